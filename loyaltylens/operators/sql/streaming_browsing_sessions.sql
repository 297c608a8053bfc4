-- A session opens with a view that has none of its member in the 30 minutes before; later views belong to the latest opening.
WITH timely AS (
    SELECT * FROM raw_product_views
    WHERE member_id IS NOT NULL AND coalesce(_ingested_at, view_timestamp) <= view_timestamp + INTERVAL 7 DAY
),
openings AS (
    SELECT DISTINCT member_id, view_timestamp AS opened FROM timely t
    WHERE NOT EXISTS (
        SELECT 1 FROM timely e
        WHERE e.member_id = t.member_id AND e.view_timestamp < t.view_timestamp AND e.view_timestamp >= t.view_timestamp - INTERVAL 30 MINUTE
    )
)
SELECT t.member_id, opened AS session_start, max(view_timestamp) AS session_end, count(DISTINCT view_id) AS views,
       count(DISTINCT product_id) AS products, count(DISTINCT view_id) FILTER (added_to_cart) AS carts
FROM timely t ASOF JOIN openings o ON t.member_id = o.member_id AND t.view_timestamp >= o.opened
GROUP BY ALL
