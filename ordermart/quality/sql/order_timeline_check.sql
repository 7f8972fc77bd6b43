SELECT DISTINCT * FROM (
    SELECT order_id, order_status, unnest([
        if(estimated_delivery_at::DATE < purchased_at::DATE, 'promised_before_purchase', NULL),
        if(purchased_at IS NULL AND approved_at IS NOT NULL
            OR approved_at IS NULL AND delivered_to_carrier_at IS NOT NULL
            OR delivered_to_carrier_at IS NULL AND delivered_to_customer_at IS NOT NULL,
            'step_skipped', NULL),
        if(order_status = 'delivered' AND delivered_to_customer_at IS NULL,
            'delivered_without_time', NULL),
        if(order_status <> 'delivered' AND delivered_to_customer_at IS NOT NULL,
            'delivery_time_with_other_status', NULL),
        if(approved_at < purchased_at, 'approved_at_too_early', NULL),
        if(delivered_to_carrier_at < purchased_at OR delivered_to_carrier_at < approved_at,
            'delivered_to_carrier_at_too_early', NULL),
        if(delivered_to_customer_at < purchased_at OR delivered_to_customer_at < approved_at
            OR delivered_to_customer_at < delivered_to_carrier_at,
            'delivered_to_customer_at_too_early', NULL)
    ]) AS finding
    FROM stg_orders)
WHERE finding IS NOT NULL
