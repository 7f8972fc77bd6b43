SELECT f.*, coalesce(category_name_english, 'Uncategorized') AS category, weight_g,
       seller_state, s.zip_code_prefix AS seller_zip,
       customer_unique_id, customer_state, c.zip_code_prefix AS customer_zip
FROM fact_sales f
LEFT JOIN (SELECT DISTINCT * FROM dim_products) p USING (product_id)
LEFT JOIN (SELECT DISTINCT * FROM dim_sellers) s USING (seller_id)
LEFT JOIN (SELECT DISTINCT * FROM dim_customers) c USING (customer_id)
