-- after: stg_products, purchase_stats, view_stats, review_stats, co_purchase
-- Percentages: floor((20000 n + d) / (2 d)) hundredths, 0 without a denominator.
SELECT p.product_id, p.product_name, p.brand, p.category, p.subcategory, p.unit_price, p.margin_pct,
       p.health_category, p.skin_concern, p.age_group_target, p.gender_target, p.is_vegan, p.is_cruelty_free,
       p.is_organic, p.is_fragrance_free, p.is_trending, p.is_bestseller, p.days_since_launch,
       CAST(coalesce(s.unique_buyers, 0) AS BIGINT) AS unique_buyers,
       CAST(coalesce(s.total_purchases, 0) AS BIGINT) AS total_purchases,
       CAST(coalesce(s.total_revenue, 0) AS DECIMAL(20,2)) AS total_revenue,
       CAST(coalesce(s.avg_transaction_value, 0) AS DOUBLE) AS avg_transaction_value,
       CAST(coalesce(s.total_units_sold, 0) AS BIGINT) AS total_units_sold,
       CAST(coalesce(v.total_views, 0) AS BIGINT) AS total_views,
       CAST(coalesce(v.unique_viewers, 0) AS BIGINT) AS unique_viewers,
       CAST(coalesce(v.avg_time_on_page, 0) AS DOUBLE) AS avg_time_on_page,
       CAST(coalesce(v.add_to_cart_count, 0) AS BIGINT) AS add_to_cart_count,
       CAST(CASE WHEN coalesce(v.total_views, 0) = 0 THEN 0
                 ELSE CAST((20000 * coalesce(v.add_to_cart_count, 0) + v.total_views) // (2 * v.total_views) AS DECIMAL(18,0)) * 0.01
            END AS DECIMAL(10,2)) AS cart_rate_pct,
       CAST(CASE WHEN coalesce(v.unique_viewers, 0) = 0 THEN 0
                 WHEN s.product_id IS NULL THEN NULL
                 ELSE CAST((20000 * s.unique_buyers + v.unique_viewers) // (2 * v.unique_viewers) AS DECIMAL(18,0)) * 0.01
            END AS DECIMAL(10,2)) AS view_to_purchase_rate,
       CAST(coalesce(r.review_count, 0) AS BIGINT) AS review_count,
       CAST(coalesce(r.avg_rating, 0) AS DECIMAL(7,6)) AS avg_rating,
       CAST(CASE WHEN coalesce(r.review_count, 0) = 0 THEN 0
                 ELSE CAST((20000 * r.positive_reviews + r.review_count) // (2 * r.review_count) AS DECIMAL(18,0)) * 0.01
            END AS DECIMAL(5,2)) AS positive_review_pct,
       CAST(CASE WHEN coalesce(r.review_count, 0) = 0 THEN 0
                 ELSE CAST((20000 * r.would_recommend_count + r.review_count) // (2 * r.review_count) AS DECIMAL(18,0)) * 0.01
            END AS DECIMAL(5,2)) AS recommend_rate_pct,
       CAST(coalesce(c.frequently_bought_together_count, 0) AS BIGINT) AS co_purchase_product_count,
       p.complementary_products
FROM stg_products p
LEFT JOIN purchase_stats s ON s.product_id = p.product_id
LEFT JOIN view_stats v ON v.product_id = p.product_id
LEFT JOIN review_stats r ON r.product_id = p.product_id
LEFT JOIN co_purchase c ON c.product_id = p.product_id
