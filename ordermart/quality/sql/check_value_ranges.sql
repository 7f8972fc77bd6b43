SELECT *
FROM (SELECT 'stg_order_items' AS model, unnest(['price', 'freight_value']) AS column_name,
             order_id AS record_id, order_item_id AS line_number,
             unnest([price, freight_value])::DOUBLE AS bad_value
      FROM stg_order_items
      UNION ALL
      SELECT 'stg_payments', unnest(['payment_installments', 'payment_value']),
             order_id, payment_sequential, unnest([payment_installments, payment_value])
      FROM stg_payments
      UNION ALL
      SELECT 'stg_products', unnest(['weight_g', 'length_cm', 'height_cm', 'width_cm']),
             product_id, NULL, unnest([weight_g, length_cm, height_cm, width_cm])
      FROM stg_products)
WHERE bad_value < 0 OR (bad_value = 0 AND column_name IN ('length_cm', 'height_cm', 'width_cm'))
