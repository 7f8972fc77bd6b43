SELECT *
FROM (SELECT DISTINCT * FROM stg_orders)
LEFT JOIN (SELECT DISTINCT * FROM dim_customers) USING (customer_id)
