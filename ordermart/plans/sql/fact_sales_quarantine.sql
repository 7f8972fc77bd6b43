SELECT * FROM (
    SELECT *, concat_ws(' ',
        if(customer_id IS NULL, 'fact_sales.customer_id.not_null', NULL),
        if(customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customers),
            'fact_sales.customer_id.relationships', NULL),
        if(delivered_date IS NOT NULL AND delivered_date NOT IN (SELECT date_day FROM dim_date),
            'fact_sales.delivered_date.relationships', NULL),
        if(estimated_delivery_date IS NOT NULL
            AND estimated_delivery_date NOT IN (SELECT date_day FROM dim_date),
            'fact_sales.estimated_delivery_date.relationships', NULL),
        if(freight_value < 0, 'fact_sales.freight_value.expression_is_true', NULL),
        if(freight_value IS NULL, 'fact_sales.freight_value.not_null', NULL),
        if(order_id IS NULL, 'fact_sales.order_id.not_null', NULL),
        if(order_item_id IS NULL, 'fact_sales.order_item_id.not_null', NULL),
        if(price < 0, 'fact_sales.price.expression_is_true', NULL),
        if(price IS NULL, 'fact_sales.price.not_null', NULL),
        if(product_id IS NULL, 'fact_sales.product_id.not_null', NULL),
        if(product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_products),
            'fact_sales.product_id.relationships', NULL),
        if(purchased_date IS NULL, 'fact_sales.purchased_date.not_null', NULL),
        if(purchased_date IS NOT NULL AND purchased_date NOT IN (SELECT date_day FROM dim_date),
            'fact_sales.purchased_date.relationships', NULL),
        if(sales_key IS NULL, 'fact_sales.sales_key.not_null', NULL),
        if(count(sales_key) OVER (PARTITION BY sales_key) > 1, 'fact_sales.sales_key.unique', NULL),
        if(seller_id IS NULL, 'fact_sales.seller_id.not_null', NULL),
        if(seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM dim_sellers),
            'fact_sales.seller_id.relationships', NULL),
        if(total_amount < 0, 'fact_sales.total_amount.expression_is_true', NULL),
        if(total_amount IS NULL, 'fact_sales.total_amount.not_null', NULL)
    ) AS failed_checks
    FROM fact_sales)
WHERE failed_checks <> ''
