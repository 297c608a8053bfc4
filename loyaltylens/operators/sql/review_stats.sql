-- Mean rating rounded half up to 6 places from the integer sum of tenths.
SELECT product_id,
       CAST(count(*) AS BIGINT) AS review_count,
       CASE WHEN count(rating) > 0 THEN CAST(CAST(
           (2 * 1000000 * sum(CAST(rating * 10 AS HUGEINT)) + 10 * count(rating)) // (20 * count(rating))
       AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(7,6)) END AS avg_rating,
       CAST(count(*) FILTER (WHERE rating >= 4) AS BIGINT) AS positive_reviews,
       CAST(count(*) FILTER (WHERE rating <= 2) AS BIGINT) AS negative_reviews,
       CAST(count(*) FILTER (WHERE would_recommend) AS BIGINT) AS would_recommend_count
FROM raw_product_reviews
GROUP BY product_id
