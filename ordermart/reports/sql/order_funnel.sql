SELECT date_trunc('month', purchased_at)::DATE AS purchase_month, count(*) AS order_count,
    count(approved_at) AS approved_orders,
    avg(approval) FILTER (approval >= 0) / 3600 AS hours_until_approved,
    count(delivered_to_carrier_at) AS shipped_orders,
    avg(handling) FILTER (handling >= 0) / 3600 AS hours_until_shipped,
    count(delivered_to_customer_at) AS delivered_orders,
    avg(transit) FILTER (transit >= 0) / 3600 AS hours_until_delivered
FROM (
    SELECT DISTINCT *, date_diff('second', purchased_at, approved_at) AS approval,
        date_diff('second', approved_at, delivered_to_carrier_at) AS handling,
        date_diff('second', delivered_to_carrier_at, delivered_to_customer_at) AS transit
    FROM stg_orders)
GROUP BY purchase_month
