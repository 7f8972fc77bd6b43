SELECT column_name, key_value, count(*) AS line_estimate, total_lines
FROM (SELECT unnest(['seller_id', 'product_id', 'order_id']) AS column_name,
             unnest([seller_id, product_id, order_id]) AS key_value,
             (SELECT count(*) FROM raw_order_items) AS total_lines
      FROM raw_order_items)
WHERE key_value IS NOT NULL
GROUP BY column_name, key_value, total_lines
HAVING count(*) >= 0.005 * total_lines
