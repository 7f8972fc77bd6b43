SELECT order_id || '-' || payment_sequential AS payment_key, order_id, customer_id,
       purchased_at::DATE AS purchased_date, order_status,
       payment_sequential, payment_type, payment_installments,
       payment_value::VARCHAR::DECIMAL(18, 2) AS payment_value
FROM stg_payments JOIN stg_orders USING (order_id)
