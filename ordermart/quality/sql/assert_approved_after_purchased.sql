SELECT order_id, purchased_at, approved_at FROM stg_orders WHERE approved_at < purchased_at
