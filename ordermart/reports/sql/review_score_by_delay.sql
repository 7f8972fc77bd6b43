SELECT (sign(delay) * least(abs(delay), 30))::INT AS delay_days, count(*) AS review_count,
       avg(review_score) AS mean_score, avg((review_score <= 2)::INT) AS low_share,
       count(*) FILTER (trim(comment_message, E' \t\r\n') <> '') AS comment_count
FROM scored_reviews
JOIN (SELECT DISTINCT order_id,
             delivered_to_customer_at::DATE - estimated_delivery_at::DATE AS delay
      FROM stg_orders) USING (order_id)
GROUP BY ALL
