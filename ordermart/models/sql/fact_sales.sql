SELECT order_id || '-' || order_item_id AS sales_key, order_id, customer_id, product_id, seller_id,
       purchased_at::DATE AS purchased_date, delivered_to_customer_at::DATE AS delivered_date,
       estimated_delivery_at::DATE AS estimated_delivery_date,
       order_item_id, order_status, purchased_at, delivered_to_customer_at,
       price, freight_value, (price + freight_value)::DECIMAL(19, 2) AS total_amount
FROM stg_order_items JOIN stg_orders USING (order_id)
