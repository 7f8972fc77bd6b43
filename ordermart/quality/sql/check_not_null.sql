SELECT *
FROM (SELECT 'stg_orders' AS model,
             unnest([if(order_id IS NULL, 'order_id', NULL),
                     if(customer_id IS NULL, 'customer_id', NULL)]) AS column_name,
             order_id, NULL::BIGINT AS line_number
      FROM stg_orders
      UNION ALL
      SELECT 'stg_order_items',
             unnest([if(order_id IS NULL, 'order_id', NULL),
                     if(order_item_id IS NULL, 'order_item_id', NULL),
                     if(product_id IS NULL, 'product_id', NULL),
                     if(seller_id IS NULL, 'seller_id', NULL),
                     if(price IS NULL, 'price', NULL),
                     if(freight_value IS NULL, 'freight_value', NULL)]),
             order_id, order_item_id
      FROM stg_order_items
      UNION ALL
      SELECT 'stg_payments',
             unnest([if(order_id IS NULL, 'order_id', NULL),
                     if(payment_sequential IS NULL, 'payment_sequential', NULL),
                     if(payment_value IS NULL, 'payment_value', NULL)]),
             order_id, payment_sequential
      FROM stg_payments)
WHERE column_name IS NOT NULL
