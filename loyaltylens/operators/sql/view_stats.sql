SELECT product_id,
       CAST(count(*) AS BIGINT) AS total_views,
       CAST(count(DISTINCT member_id) AS BIGINT) AS unique_viewers,
       CAST(avg(time_on_page_seconds) AS DOUBLE) AS avg_time_on_page,
       CAST(count(*) FILTER (WHERE added_to_cart) AS BIGINT) AS add_to_cart_count,
       CAST(count(*) FILTER (WHERE added_to_wishlist) AS BIGINT) AS wishlist_count
FROM raw_product_views
GROUP BY product_id
