-- after: stg_transactions
SELECT product_id,
       CAST(count(DISTINCT member_id) AS BIGINT) AS unique_buyers,
       CAST(count(*) AS BIGINT) AS total_purchases,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
       CAST(avg(total_amount) AS DOUBLE) AS avg_transaction_value,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       CAST(avg(quantity) AS DOUBLE) AS avg_units_per_transaction,
       CAST(count(DISTINCT transaction_date) AS BIGINT) AS purchase_days,
       min(transaction_date) AS first_sale_date,
       max(transaction_date) AS last_sale_date
FROM stg_transactions
GROUP BY product_id
