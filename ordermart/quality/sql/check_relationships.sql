SELECT 'customer_id' AS column_name, customer_id AS missing_value, count(*) AS row_count,
       coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue
FROM fact_sales WHERE customer_id NOT IN (SELECT customer_id FROM dim_customers)
  AND customer_id IS NOT NULL
GROUP BY customer_id
UNION ALL
SELECT 'product_id' AS column_name, product_id AS missing_value, count(*) AS row_count,
       coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue
FROM fact_sales WHERE product_id NOT IN (SELECT product_id FROM dim_products)
  AND product_id IS NOT NULL
GROUP BY product_id
UNION ALL
SELECT 'seller_id' AS column_name, seller_id AS missing_value, count(*) AS row_count,
       coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue
FROM fact_sales WHERE seller_id NOT IN (SELECT seller_id FROM dim_sellers)
  AND seller_id IS NOT NULL
GROUP BY seller_id
