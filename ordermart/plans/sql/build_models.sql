SELECT model,
       if(model LIKE 'stg%', 'staging', 'analytics') AS layer,
       if(model LIKE 'stg%', 'view', 'table') AS stored_as,
       row_count, column_count
FROM (VALUES
    ('stg_customers', (SELECT count(*) FROM stg_customers), 5),
    ('stg_orders', (SELECT count(*) FROM stg_orders), 8),
    ('stg_order_items', (SELECT count(*) FROM stg_order_items), 7),
    ('stg_payments', (SELECT count(*) FROM stg_payments), 5),
    ('stg_reviews', (SELECT count(*) FROM stg_reviews), 7),
    ('stg_products', (SELECT count(*) FROM stg_products), 9),
    ('stg_sellers', (SELECT count(*) FROM stg_sellers), 4),
    ('stg_geolocation', (SELECT count(*) FROM stg_geolocation), 5),
    ('stg_category_translation', (SELECT count(*) FROM stg_category_translation), 2),
    ('dim_customers', (SELECT count(*) FROM dim_customers), 5),
    ('dim_products', (SELECT count(*) FROM dim_products), 10),
    ('dim_sellers', (SELECT count(*) FROM dim_sellers), 4),
    ('dim_date', (SELECT count(*) FROM dim_date), 9),
    ('fact_sales', (SELECT count(*) FROM fact_sales), 15)
) AS models(model, row_count, column_count)
