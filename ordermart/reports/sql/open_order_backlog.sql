SELECT date_day, customer_state, count(*) AS open_orders,
       count(*) FILTER (estimated_delivery_at::DATE < date_day) AS overdue_orders
FROM (SELECT customer_state, estimated_delivery_at,
             unnest(generate_series(
                 purchased_at::DATE,
                 least(delivered_to_customer_at::DATE - 1,
                       (SELECT max(purchased_at)::DATE FROM stg_orders)),
                 INTERVAL 1 DAY))::DATE AS date_day
      FROM orders_with_customer
      WHERE order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable'))
GROUP BY date_day, customer_state
