SELECT 'stg_order_items' AS model, order_id, order_item_id AS line_number,
       count(*) AS row_count, count(DISTINCT i) AS version_count
FROM stg_order_items i GROUP BY order_id, order_item_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_payments', order_id, payment_sequential, count(*), count(DISTINCT p)
FROM stg_payments p GROUP BY order_id, payment_sequential HAVING count(*) > 1
