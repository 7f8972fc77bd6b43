SELECT seller_state, customer_state, count(*) AS order_count, count(*) FILTER (late) AS late_orders,
       avg(late::INT) AS late_share, avg(days) AS mean_days, median(days)::DOUBLE AS median_days
FROM (SELECT DISTINCT order_id, seller_state, customer_state,
             delivered_date - purchased_date AS days,
             delivered_date > estimated_delivery_date AS late
      FROM sales_with_dimensions)
WHERE days IS NOT NULL AND late IS NOT NULL
GROUP BY seller_state, customer_state
