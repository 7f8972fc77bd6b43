SELECT * FROM raw_order_payments
