SELECT DISTINCT ON (order_id) * FROM order_updates ORDER BY changed_at DESC, update_id DESC
