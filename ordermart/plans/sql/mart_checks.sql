SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (VALUES
    ('dim_customers', 'customer_id', 'unique',
     (SELECT count(*)
      FROM (SELECT 1 FROM dim_customers GROUP BY customer_id HAVING count(customer_id) > 1))),
    ('dim_customers', 'customer_id', 'not_null',
     (SELECT count(*) FROM dim_customers WHERE customer_id IS NULL)),
    ('dim_products', 'product_id', 'unique',
     (SELECT count(*)
      FROM (SELECT 1 FROM dim_products GROUP BY product_id HAVING count(product_id) > 1))),
    ('dim_products', 'product_id', 'not_null',
     (SELECT count(*) FROM dim_products WHERE product_id IS NULL)),
    ('dim_sellers', 'seller_id', 'unique',
     (SELECT count(*)
      FROM (SELECT 1 FROM dim_sellers GROUP BY seller_id HAVING count(seller_id) > 1))),
    ('dim_sellers', 'seller_id', 'not_null',
     (SELECT count(*) FROM dim_sellers WHERE seller_id IS NULL)),
    ('fact_sales', 'sales_key', 'unique',
     (SELECT count(*)
      FROM (SELECT 1 FROM fact_sales GROUP BY sales_key HAVING count(sales_key) > 1))),
    ('fact_sales', 'sales_key', 'not_null',
     (SELECT count(*) FROM fact_sales WHERE sales_key IS NULL)),
    ('dim_date', 'date_day', 'unique',
     (SELECT count(*) FROM (SELECT 1 FROM dim_date GROUP BY date_day HAVING count(date_day) > 1))),
    ('dim_date', 'date_day', 'not_null',
     (SELECT count(*) FROM dim_date WHERE date_day IS NULL)),
    ('fact_sales', 'order_id', 'not_null',
     (SELECT count(*) FROM fact_sales WHERE order_id IS NULL)),
    ('fact_sales', 'customer_id', 'not_null',
     (SELECT count(*) FROM fact_sales WHERE customer_id IS NULL)),
    ('fact_sales', 'product_id', 'not_null',
     (SELECT count(*) FROM fact_sales WHERE product_id IS NULL)),
    ('fact_sales', 'seller_id', 'not_null',
     (SELECT count(*) FROM fact_sales WHERE seller_id IS NULL)),
    ('fact_sales', 'purchased_date', 'not_null',
     (SELECT count(*) FROM fact_sales WHERE purchased_date IS NULL)),
    ('fact_sales', 'order_item_id', 'not_null',
     (SELECT count(*) FROM fact_sales WHERE order_item_id IS NULL)),
    ('fact_sales', 'price', 'not_null',
     (SELECT count(*) FROM fact_sales WHERE price IS NULL)),
    ('fact_sales', 'freight_value', 'not_null',
     (SELECT count(*) FROM fact_sales WHERE freight_value IS NULL)),
    ('fact_sales', 'total_amount', 'not_null',
     (SELECT count(*) FROM fact_sales WHERE total_amount IS NULL)),
    ('dim_date', 'year', 'not_null',
     (SELECT count(*) FROM dim_date WHERE year IS NULL)),
    ('dim_date', 'month', 'not_null',
     (SELECT count(*) FROM dim_date WHERE month IS NULL)),
    ('dim_date', 'quarter', 'not_null',
     (SELECT count(*) FROM dim_date WHERE quarter IS NULL)),
    ('dim_date', 'day_of_week', 'not_null',
     (SELECT count(*) FROM dim_date WHERE day_of_week IS NULL)),
    ('dim_date', 'day_of_month', 'not_null',
     (SELECT count(*) FROM dim_date WHERE day_of_month IS NULL)),
    ('dim_date', 'is_weekend', 'not_null',
     (SELECT count(*) FROM dim_date WHERE is_weekend IS NULL)),
    ('fact_sales', 'price', 'expression_is_true',
     (SELECT count(*) FROM fact_sales WHERE price < 0)),
    ('fact_sales', 'freight_value', 'expression_is_true',
     (SELECT count(*) FROM fact_sales WHERE freight_value < 0)),
    ('fact_sales', 'total_amount', 'expression_is_true',
     (SELECT count(*) FROM fact_sales WHERE total_amount < 0)),
    ('dim_date', 'quarter', 'accepted_values',
     (SELECT count(*) FROM dim_date WHERE quarter NOT BETWEEN 1 AND 4)),
    ('fact_sales', 'customer_id', 'relationships',
     (SELECT count(customer_id) FROM fact_sales ANTI JOIN dim_customers USING (customer_id))),
    ('fact_sales', 'product_id', 'relationships',
     (SELECT count(product_id) FROM fact_sales ANTI JOIN dim_products USING (product_id))),
    ('fact_sales', 'seller_id', 'relationships',
     (SELECT count(seller_id) FROM fact_sales ANTI JOIN dim_sellers USING (seller_id))),
    ('fact_sales', 'purchased_date', 'relationships',
     (SELECT count(purchased_date)
      FROM fact_sales ANTI JOIN dim_date ON date_day = purchased_date)),
    ('fact_sales', 'delivered_date', 'relationships',
     (SELECT count(delivered_date)
      FROM fact_sales ANTI JOIN dim_date ON date_day = delivered_date)),
    ('fact_sales', 'estimated_delivery_date', 'relationships',
     (SELECT count(estimated_delivery_date)
      FROM fact_sales ANTI JOIN dim_date ON date_day = estimated_delivery_date))
) AS checks(model, column_name, kind, failures)
