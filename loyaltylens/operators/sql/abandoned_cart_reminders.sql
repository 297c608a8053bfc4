-- after: stg_members, stg_products
SELECT v.member_id, v.product_id, any_value(p.product_name) AS product_name, any_value(p.unit_price) AS unit_price,
       count(DISTINCT view_id) AS cart_adds, max(view_timestamp) AS last_cart_at,
       (DATE '2024-02-01' - max(view_timestamp)::DATE)::INTEGER AS days_since_cart
FROM raw_product_views v JOIN stg_members m USING (member_id) JOIN stg_products p ON p.product_id = v.product_id
WHERE added_to_cart AND view_timestamp IS NOT NULL
GROUP BY v.member_id, v.product_id
HAVING NOT EXISTS (
    SELECT 1 FROM raw_transactions t
    WHERE t.member_id = v.member_id AND t.product_id = v.product_id AND t.transaction_date >= max(v.view_timestamp)::DATE
)
