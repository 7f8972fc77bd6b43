SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (VALUES
    ('stg_customers', 'customer_id', 'unique',
     (SELECT count(*)
      FROM (SELECT 1 FROM stg_customers GROUP BY customer_id HAVING count(customer_id) > 1))),
    ('stg_customers', 'customer_id', 'not_null',
     (SELECT count(*) FROM stg_customers WHERE customer_id IS NULL)),
    ('stg_orders', 'order_id', 'unique',
     (SELECT count(*)
      FROM (SELECT 1 FROM stg_orders GROUP BY order_id HAVING count(order_id) > 1))),
    ('stg_orders', 'order_id', 'not_null',
     (SELECT count(*) FROM stg_orders WHERE order_id IS NULL)),
    ('stg_products', 'product_id', 'unique',
     (SELECT count(*)
      FROM (SELECT 1 FROM stg_products GROUP BY product_id HAVING count(product_id) > 1))),
    ('stg_products', 'product_id', 'not_null',
     (SELECT count(*) FROM stg_products WHERE product_id IS NULL)),
    ('stg_sellers', 'seller_id', 'unique',
     (SELECT count(*)
      FROM (SELECT 1 FROM stg_sellers GROUP BY seller_id HAVING count(seller_id) > 1))),
    ('stg_sellers', 'seller_id', 'not_null',
     (SELECT count(*) FROM stg_sellers WHERE seller_id IS NULL)),
    ('stg_category_translation', 'category_name', 'unique',
     (SELECT count(*)
      FROM (SELECT 1 FROM stg_category_translation GROUP BY category_name
            HAVING count(category_name) > 1))),
    ('stg_category_translation', 'category_name', 'not_null',
     (SELECT count(*) FROM stg_category_translation WHERE category_name IS NULL)),
    ('stg_orders', 'customer_id', 'not_null',
     (SELECT count(*) FROM stg_orders WHERE customer_id IS NULL)),
    ('stg_order_items', 'order_id', 'not_null',
     (SELECT count(*) FROM stg_order_items WHERE order_id IS NULL)),
    ('stg_order_items', 'order_item_id', 'not_null',
     (SELECT count(*) FROM stg_order_items WHERE order_item_id IS NULL)),
    ('stg_order_items', 'product_id', 'not_null',
     (SELECT count(*) FROM stg_order_items WHERE product_id IS NULL)),
    ('stg_order_items', 'seller_id', 'not_null',
     (SELECT count(*) FROM stg_order_items WHERE seller_id IS NULL)),
    ('stg_order_items', 'price', 'not_null',
     (SELECT count(*) FROM stg_order_items WHERE price IS NULL)),
    ('stg_order_items', 'freight_value', 'not_null',
     (SELECT count(*) FROM stg_order_items WHERE freight_value IS NULL)),
    ('stg_payments', 'order_id', 'not_null',
     (SELECT count(*) FROM stg_payments WHERE order_id IS NULL)),
    ('stg_payments', 'payment_sequential', 'not_null',
     (SELECT count(*) FROM stg_payments WHERE payment_sequential IS NULL)),
    ('stg_payments', 'payment_value', 'not_null',
     (SELECT count(*) FROM stg_payments WHERE payment_value IS NULL)),
    ('stg_reviews', 'review_id', 'not_null',
     (SELECT count(*) FROM stg_reviews WHERE review_id IS NULL)),
    ('stg_reviews', 'order_id', 'not_null',
     (SELECT count(*) FROM stg_reviews WHERE order_id IS NULL)),
    ('stg_geolocation', 'zip_code_prefix', 'not_null',
     (SELECT count(*) FROM stg_geolocation WHERE zip_code_prefix IS NULL)),
    ('stg_products', 'weight_g', 'expression_is_true',
     (SELECT count(*) FROM stg_products WHERE weight_g < 0)),
    ('stg_order_items', 'price', 'expression_is_true',
     (SELECT count(*) FROM stg_order_items WHERE price < 0)),
    ('stg_order_items', 'freight_value', 'expression_is_true',
     (SELECT count(*) FROM stg_order_items WHERE freight_value < 0)),
    ('stg_payments', 'payment_installments', 'expression_is_true',
     (SELECT count(*) FROM stg_payments WHERE payment_installments < 0)),
    ('stg_payments', 'payment_value', 'expression_is_true',
     (SELECT count(*) FROM stg_payments WHERE payment_value < 0)),
    ('stg_products', 'length_cm', 'expression_is_true',
     (SELECT count(*) FROM stg_products WHERE length_cm <= 0)),
    ('stg_products', 'height_cm', 'expression_is_true',
     (SELECT count(*) FROM stg_products WHERE height_cm <= 0)),
    ('stg_products', 'width_cm', 'expression_is_true',
     (SELECT count(*) FROM stg_products WHERE width_cm <= 0)),
    ('stg_orders', 'order_status', 'accepted_values',
     (SELECT coalesce(sum(row_count), 0)::BIGINT
      FROM check_accepted_values WHERE model = 'stg_orders')),
    ('stg_payments', 'payment_type', 'accepted_values',
     (SELECT coalesce(sum(row_count), 0)::BIGINT
      FROM check_accepted_values WHERE model = 'stg_payments')),
    ('stg_reviews', 'review_score', 'accepted_values',
     (SELECT coalesce(sum(row_count), 0)::BIGINT
      FROM check_accepted_values WHERE model = 'stg_reviews')),
    ('stg_order_items', 'order_id,order_item_id', 'unique_combination',
     (SELECT count(*) FROM check_unique_combination WHERE model = 'stg_order_items')),
    ('stg_payments', 'order_id,payment_sequential', 'unique_combination',
     (SELECT count(*) FROM check_unique_combination WHERE model = 'stg_payments'))
) AS checks(model, column_name, kind, failures)
