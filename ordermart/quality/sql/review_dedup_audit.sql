SELECT review_id, count(*) AS row_count, count(DISTINCT r) AS version_count,
       count(DISTINCT r.order_id) AS order_count, count(DISTINCT review_score) AS score_count,
       count(DISTINCT r.order_id) FILTER (kept.order_id IS NULL) AS orders_lost
FROM raw_order_reviews r
LEFT JOIN (SELECT DISTINCT order_id FROM stg_reviews) kept ON kept.order_id = r.order_id
GROUP BY review_id
HAVING count(*) > 1
