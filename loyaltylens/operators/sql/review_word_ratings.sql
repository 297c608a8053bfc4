-- after: stg_products
WITH rated AS (
    SELECT p.category, r.rating, regexp_extract_all(lower(concat_ws(' ', review_title, review_text)), '[\p{L}\p{M}\p{Nd}]+') AS words
    FROM (SELECT DISTINCT * FROM raw_product_reviews WHERE rating IS NOT NULL) r LEFT JOIN stg_products p USING (product_id)
)
SELECT category, word, count(*) AS reviews, avg(rating) AS avg_rating,
       (SELECT avg(rating) FROM rated a WHERE a.category IS NOT DISTINCT FROM w.category) AS category_avg_rating
FROM (SELECT category, rating, unnest(list_distinct(words)) AS word FROM rated) w
GROUP BY category, word
