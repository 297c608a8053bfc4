-- Catalog with trimmed text, margin, exact margin percentage and days since launch.
SELECT product_id, trim(product_name) AS product_name, trim(brand) AS brand, trim(category) AS category,
       trim(subcategory) AS subcategory, unit_price, cost_price,
       CAST(unit_price - cost_price AS DECIMAL(11,2)) AS gross_margin,
       CASE WHEN unit_price <> 0 THEN CAST(
           CAST(sign(CAST((unit_price - cost_price) * 100 AS BIGINT)) * sign(CAST(unit_price * 100 AS BIGINT))
                * ((2 * abs(CAST((unit_price - cost_price) * 100 AS HUGEINT)) * 10000 + abs(CAST(unit_price * 100 AS HUGEINT)))
                   // (2 * abs(CAST(unit_price * 100 AS HUGEINT)))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2))
       END AS margin_pct,
       is_prescription, is_pharmacy_only, is_loyalty_exclusive, points_multiplier, health_category, skin_concern,
       age_group_target, gender_target, ingredient_highlights, is_vegan, is_cruelty_free, is_organic,
       is_fragrance_free, product_size, units_per_pack, avg_rating, review_count, launch_date,
       CAST(datediff('day', launch_date, DATE '2024-02-01') AS INTEGER) AS days_since_launch,
       is_trending, is_bestseller, complementary_products, _ingested_at
FROM raw_products
