-- after: stg_transactions
SELECT transaction_month, day_type, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT basket_id) AS BIGINT) AS baskets,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue,
       CAST(count(DISTINCT member_id) AS BIGINT) AS members
FROM stg_transactions GROUP BY transaction_month, day_type
