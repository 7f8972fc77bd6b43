SELECT DISTINCT *, NULL::BIGINT AS update_id
FROM raw_orders ANTI JOIN order_updates USING (order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, received_at, is_deleted) FROM winning_updates WHERE NOT is_deleted
