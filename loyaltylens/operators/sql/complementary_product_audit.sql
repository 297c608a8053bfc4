WITH entries AS (
    SELECT DISTINCT product_id, trim(e, ' ') AS entry
    FROM (SELECT product_id, unnest(string_split(complementary_products, ',')) AS e FROM raw_products)
    WHERE trim(e, ' ') <> ''
)
SELECT p.product_id, count(entry) AS listed, count(entry) FILTER (entry IN (SELECT product_id FROM raw_products)) AS in_catalog,
       count(entry) FILTER (entry <> p.product_id AND (p.product_id, entry) IN (
           SELECT (a.product_id, b.product_id) FROM raw_transactions a JOIN raw_transactions b USING (basket_id)
       )) AS bought_together
FROM raw_products p LEFT JOIN entries e ON e.product_id = p.product_id
GROUP BY p.product_id
