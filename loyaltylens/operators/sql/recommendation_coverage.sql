-- after: final_recommendations, member_features, product_features
SELECT a.n AS active_members, f.m AS members_with_recommendations,
       CAST(CASE WHEN a.n = 0 THEN 0 ELSE CAST((20000 * f.m + a.n) // (2 * a.n) AS DECIMAL(18,0)) * 0.01 END AS DECIMAL(5,2))
           AS member_coverage_pct,
       c.n AS catalog_products, f.p AS products_recommended,
       CAST(CASE WHEN c.n = 0 THEN 0 ELSE CAST((20000 * f.p + c.n) // (2 * c.n) AS DECIMAL(18,0)) * 0.01 END AS DECIMAL(5,2))
           AS catalog_coverage_pct
FROM (SELECT CAST(count(*) AS BIGINT) AS n FROM member_features) a,
     (SELECT CAST(count(*) AS BIGINT) AS n FROM product_features) c,
     (SELECT CAST(count(DISTINCT member_id) AS BIGINT) AS m, CAST(count(DISTINCT product_id) AS BIGINT) AS p
      FROM final_recommendations) f
