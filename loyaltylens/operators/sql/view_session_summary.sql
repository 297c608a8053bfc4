SELECT session_id, CAST(count(*) AS BIGINT) AS views, CAST(count(DISTINCT product_id) AS BIGINT) AS products,
       CAST(count(*) FILTER (WHERE added_to_cart) AS BIGINT) AS carts, CAST(count(DISTINCT member_id) AS BIGINT) AS members,
       min(view_timestamp) AS first_view, max(view_timestamp) AS last_view,
       CAST(date_sub('second', min(view_timestamp), max(view_timestamp)) AS BIGINT) AS duration_seconds
FROM (SELECT * FROM raw_product_views
      QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY _ingested_at ASC NULLS LAST) = 1)
WHERE session_id IS NOT NULL
GROUP BY session_id
