-- after: stg_members, stg_products, abandoned_cart_reminders, replenishment_due_dates, final_recommendations, recommendation_suitability_audit
WITH cart AS (
    SELECT DISTINCT ON (member_id) member_id, product_id FROM abandoned_cart_reminders
    WHERE days_since_cart <= 7 ORDER BY member_id, last_cart_at DESC, product_id
), due AS (
    SELECT DISTINCT ON (member_id) member_id, product_id FROM replenishment_due_dates
    WHERE due_date BETWEEN DATE '2024-01-25' AND DATE '2024-02-08' ORDER BY member_id, due_date, product_id
), advice AS (
    SELECT DISTINCT ON (member_id) member_id, product_id FROM final_recommendations f
    WHERE NOT EXISTS (SELECT 1 FROM recommendation_suitability_audit u WHERE u.member_id = f.member_id AND u.product_id = f.product_id)
    ORDER BY member_id, final_rank, product_id
), chosen AS (
    SELECT m.member_id, m.email, m.first_name, coalesce(c.product_id, d.product_id, r.product_id) AS product_id,
           CASE WHEN c.product_id IS NOT NULL THEN 'cart' WHEN d.product_id IS NOT NULL THEN 'replenish' ELSE 'recommendation' END AS offer_type
    FROM stg_members m LEFT JOIN cart c USING (member_id) LEFT JOIN due d USING (member_id) LEFT JOIN advice r USING (member_id)
    WHERE m.email <> ''
)
SELECT member_id, email, first_name, offer_type, product_id, product_name FROM chosen JOIN stg_products USING (product_id)
