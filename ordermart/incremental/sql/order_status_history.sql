WITH versions AS (
    SELECT DISTINCT order_id, order_status AS status, NULL::TIMESTAMP AS valid_from FROM raw_orders
    UNION ALL
    (SELECT DISTINCT ON (order_id, changed_at)
            order_id, if(is_deleted, 'withdrawn', order_status), changed_at
     FROM order_updates ORDER BY update_id DESC)),
starts AS (
    SELECT * FROM versions
    WINDOW timeline AS (PARTITION BY order_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER timeline = 1 OR status IS DISTINCT FROM lag(status) OVER timeline)
SELECT order_id, row_number() OVER periods::INT AS period_number, status, valid_from,
       lead(valid_from) OVER periods AS valid_to, lead(order_id) OVER periods IS NULL AS is_current
FROM starts
WINDOW periods AS (PARTITION BY order_id ORDER BY valid_from NULLS FIRST)
