WITH lines AS (SELECT * FROM stg_order_items JOIN stg_orders USING (order_id)),
reviews AS (
    SELECT seller_id, count(*) AS review_count, avg(review_score) AS mean_review_score
    FROM (SELECT DISTINCT seller_id, order_id FROM lines) JOIN scored_reviews USING (order_id)
    GROUP BY seller_id)
SELECT seller_id, count(order_id) AS line_count,
       coalesce(sum(price + freight_value), 0)::DECIMAL(28, 2) AS revenue,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (order_status = 'canceled') AS canceled_orders,
       count(DISTINCT order_id) FILTER (delivered_to_carrier_at > shipping_limit_date)
           AS late_handover_orders,
       coalesce(max(review_count), 0) AS review_count, max(mean_review_score) AS mean_review_score
FROM (SELECT DISTINCT seller_id FROM dim_sellers)
LEFT JOIN lines USING (seller_id)
LEFT JOIN reviews USING (seller_id)
GROUP BY seller_id
