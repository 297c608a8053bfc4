-- after: purchase_history
SELECT member_id, brand,
       CAST(sum(purchase_count) AS BIGINT) AS brand_purchases,
       CAST(sum(total_spend) AS DECIMAL(20,2)) AS brand_spend,
       CAST(rank() OVER (PARTITION BY member_id ORDER BY sum(total_spend) DESC NULLS LAST) AS INTEGER) AS brand_rank
FROM purchase_history
GROUP BY member_id, brand
