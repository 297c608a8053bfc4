-- after: product_features
SELECT category, CAST(count(DISTINCT product_id) AS BIGINT) AS product_count,
       CAST(sum(total_revenue) AS DECIMAL(30,2)) AS total_revenue, CAST(sum(total_purchases) AS BIGINT) AS total_purchases,
       CAST(avg(avg_rating) AS DOUBLE) AS avg_rating, CAST(avg(view_to_purchase_rate) AS DOUBLE) AS avg_conversion
FROM product_features GROUP BY category
