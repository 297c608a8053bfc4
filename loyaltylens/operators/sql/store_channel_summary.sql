-- after: stg_transactions
SELECT store_id, channel, transaction_month, count(*) AS lines, count(DISTINCT basket_id) AS baskets,
       sum(total_amount)::DECIMAL(20,2) AS revenue, count(DISTINCT member_id) AS members
FROM stg_transactions
GROUP BY ALL
