-- Rows, repeats and null or unknown member and product references per raw table (34 checks).
SELECT 'raw_members' AS table_name, 'rows' AS check_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_members
UNION ALL
SELECT 'raw_members', 'repeated_rows', CAST((SELECT count(*) FROM raw_members) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_members)) AS BIGINT)
UNION ALL
SELECT 'raw_members', 'repeated_ids', CAST((SELECT count(*) FROM raw_members) - (SELECT count(*) FROM (SELECT DISTINCT member_id FROM raw_members)) AS BIGINT)
UNION ALL
SELECT 'raw_products' AS table_name, 'rows' AS check_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_products
UNION ALL
SELECT 'raw_products', 'repeated_rows', CAST((SELECT count(*) FROM raw_products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_products)) AS BIGINT)
UNION ALL
SELECT 'raw_products', 'repeated_ids', CAST((SELECT count(*) FROM raw_products) - (SELECT count(*) FROM (SELECT DISTINCT product_id FROM raw_products)) AS BIGINT)
UNION ALL
SELECT 'raw_transactions' AS table_name, 'rows' AS check_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_transactions
UNION ALL
SELECT 'raw_transactions', 'repeated_rows', CAST((SELECT count(*) FROM raw_transactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_transactions)) AS BIGINT)
UNION ALL
SELECT 'raw_transactions', 'repeated_ids', CAST((SELECT count(*) FROM raw_transactions) - (SELECT count(*) FROM (SELECT DISTINCT transaction_id FROM raw_transactions)) AS BIGINT)
UNION ALL
SELECT 'raw_transactions', 'null_member', CAST(count(*) FILTER (WHERE member_id IS NULL) AS BIGINT) FROM raw_transactions
UNION ALL
SELECT 'raw_transactions', 'unknown_member', CAST(count(*) AS BIGINT) FROM raw_transactions e WHERE member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_members m WHERE m.member_id = e.member_id)
UNION ALL
SELECT 'raw_transactions', 'null_product', CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) FROM raw_transactions
UNION ALL
SELECT 'raw_transactions', 'unknown_product', CAST(count(*) AS BIGINT) FROM raw_transactions e WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_products p WHERE p.product_id = e.product_id)
UNION ALL
SELECT 'raw_product_views' AS table_name, 'rows' AS check_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_product_views
UNION ALL
SELECT 'raw_product_views', 'repeated_rows', CAST((SELECT count(*) FROM raw_product_views) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_product_views)) AS BIGINT)
UNION ALL
SELECT 'raw_product_views', 'repeated_ids', CAST((SELECT count(*) FROM raw_product_views) - (SELECT count(*) FROM (SELECT DISTINCT view_id FROM raw_product_views)) AS BIGINT)
UNION ALL
SELECT 'raw_product_views', 'null_member', CAST(count(*) FILTER (WHERE member_id IS NULL) AS BIGINT) FROM raw_product_views
UNION ALL
SELECT 'raw_product_views', 'unknown_member', CAST(count(*) AS BIGINT) FROM raw_product_views e WHERE member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_members m WHERE m.member_id = e.member_id)
UNION ALL
SELECT 'raw_product_views', 'null_product', CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) FROM raw_product_views
UNION ALL
SELECT 'raw_product_views', 'unknown_product', CAST(count(*) AS BIGINT) FROM raw_product_views e WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_products p WHERE p.product_id = e.product_id)
UNION ALL
SELECT 'raw_product_reviews' AS table_name, 'rows' AS check_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_product_reviews
UNION ALL
SELECT 'raw_product_reviews', 'repeated_rows', CAST((SELECT count(*) FROM raw_product_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_product_reviews)) AS BIGINT)
UNION ALL
SELECT 'raw_product_reviews', 'repeated_ids', CAST((SELECT count(*) FROM raw_product_reviews) - (SELECT count(*) FROM (SELECT DISTINCT review_id FROM raw_product_reviews)) AS BIGINT)
UNION ALL
SELECT 'raw_product_reviews', 'null_member', CAST(count(*) FILTER (WHERE member_id IS NULL) AS BIGINT) FROM raw_product_reviews
UNION ALL
SELECT 'raw_product_reviews', 'unknown_member', CAST(count(*) AS BIGINT) FROM raw_product_reviews e WHERE member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_members m WHERE m.member_id = e.member_id)
UNION ALL
SELECT 'raw_product_reviews', 'null_product', CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) FROM raw_product_reviews
UNION ALL
SELECT 'raw_product_reviews', 'unknown_product', CAST(count(*) AS BIGINT) FROM raw_product_reviews e WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_products p WHERE p.product_id = e.product_id)
UNION ALL
SELECT 'raw_member_interactions' AS table_name, 'rows' AS check_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_member_interactions
UNION ALL
SELECT 'raw_member_interactions', 'repeated_rows', CAST((SELECT count(*) FROM raw_member_interactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_member_interactions)) AS BIGINT)
UNION ALL
SELECT 'raw_member_interactions', 'repeated_ids', CAST((SELECT count(*) FROM raw_member_interactions) - (SELECT count(*) FROM (SELECT DISTINCT interaction_id FROM raw_member_interactions)) AS BIGINT)
UNION ALL
SELECT 'raw_member_interactions', 'null_member', CAST(count(*) FILTER (WHERE member_id IS NULL) AS BIGINT) FROM raw_member_interactions
UNION ALL
SELECT 'raw_member_interactions', 'unknown_member', CAST(count(*) AS BIGINT) FROM raw_member_interactions e WHERE member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_members m WHERE m.member_id = e.member_id)
UNION ALL
SELECT 'raw_member_interactions', 'null_product', CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) FROM raw_member_interactions
UNION ALL
SELECT 'raw_member_interactions', 'unknown_product', CAST(count(*) AS BIGINT) FROM raw_member_interactions e WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_products p WHERE p.product_id = e.product_id)
