-- after: purchase_history
SELECT member_id,
       CAST(count(DISTINCT product_id) AS BIGINT) AS unique_products_purchased,
       CAST(count(DISTINCT category) AS BIGINT) AS unique_categories,
       CAST(count(DISTINCT brand) AS BIGINT) AS unique_brands,
       CAST(sum(purchase_count) AS BIGINT) AS total_purchases,
       CAST(sum(total_spend) AS DECIMAL(20,2)) AS total_spend,
       CAST(avg(avg_spend) AS DOUBLE) AS avg_basket_value,
       min(first_purchase_date) AS first_ever_purchase,
       max(last_purchase_date) AS last_ever_purchase
FROM purchase_history
GROUP BY member_id
