SELECT * FROM fact_sales ANTI JOIN order_updates USING (order_id)
UNION ALL
SELECT order_id || '-' || order_item_id, order_id, customer_id, product_id, seller_id,
       order_purchase_timestamp::TIMESTAMP::DATE, order_delivered_customer_date::TIMESTAMP::DATE,
       order_estimated_delivery_date::TIMESTAMP::DATE, order_item_id, order_status,
       order_purchase_timestamp::TIMESTAMP, order_delivered_customer_date::TIMESTAMP,
       price, freight_value, (price + freight_value)::DECIMAL(19, 2)
FROM stg_order_items JOIN winning_updates USING (order_id)
WHERE NOT is_deleted
