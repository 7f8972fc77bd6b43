SELECT f.*,
       2 * 6371 * asin(sqrt(
           sin(radians(b.latitude - a.latitude) / 2) ^ 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * sin(radians(b.longitude - a.longitude) / 2) ^ 2)) AS km
FROM sales_with_dimensions f
LEFT JOIN dim_geography a ON a.zip_code_prefix = seller_zip
LEFT JOIN dim_geography b ON b.zip_code_prefix = customer_zip
