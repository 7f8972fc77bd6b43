WITH shares AS (
    SELECT order_id, category, weight / sum(weight) OVER (PARTITION BY order_id) AS share
    FROM (SELECT order_id, coalesce(category_name_english, 'Uncategorized') AS category,
                 sum(price + freight_value) AS weight
          FROM stg_order_items LEFT JOIN (SELECT DISTINCT * FROM dim_products) USING (product_id)
          WHERE price + freight_value > 0
          GROUP BY ALL))
SELECT category, payment_type, count(*) AS payment_count,
       sum(payment_value::VARCHAR::DECIMAL(18, 2) * coalesce(share, 1)) AS allocated_value
FROM stg_payments LEFT JOIN shares USING (order_id)
WHERE payment_value IS NOT NULL
GROUP BY category, payment_type
