SELECT 'PRODUCTS' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_products
UNION ALL SELECT 'MEMBERS', CAST(count(*) AS BIGINT) FROM raw_members
UNION ALL SELECT 'TRANSACTIONS', CAST(count(*) AS BIGINT) FROM raw_transactions
UNION ALL SELECT 'PRODUCT_VIEWS', CAST(count(*) AS BIGINT) FROM raw_product_views
UNION ALL SELECT 'PRODUCT_REVIEWS', CAST(count(*) AS BIGINT) FROM raw_product_reviews
UNION ALL SELECT 'MEMBER_INTERACTIONS', CAST(count(*) AS BIGINT) FROM raw_member_interactions
