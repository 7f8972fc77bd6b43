SELECT 'stg_orders' AS model, 'order_id' AS column_name,
       order_id AS key_value, count(*) AS row_count
FROM stg_orders GROUP BY order_id HAVING count(order_id) > 1
UNION ALL
SELECT 'dim_customers' AS model, 'customer_id' AS column_name,
       customer_id AS key_value, count(*) AS row_count
FROM dim_customers GROUP BY customer_id HAVING count(customer_id) > 1
UNION ALL
SELECT 'dim_products' AS model, 'product_id' AS column_name,
       product_id AS key_value, count(*) AS row_count
FROM dim_products GROUP BY product_id HAVING count(product_id) > 1
UNION ALL
SELECT 'dim_sellers' AS model, 'seller_id' AS column_name,
       seller_id AS key_value, count(*) AS row_count
FROM dim_sellers GROUP BY seller_id HAVING count(seller_id) > 1
UNION ALL
SELECT 'raw_order_reviews' AS model, 'review_id' AS column_name,
       review_id AS key_value, count(*) AS row_count
FROM raw_order_reviews GROUP BY review_id HAVING count(review_id) > 1
UNION ALL
SELECT 'fact_sales' AS model, 'sales_key' AS column_name,
       sales_key AS key_value, count(*) AS row_count
FROM fact_sales GROUP BY sales_key HAVING count(sales_key) > 1
