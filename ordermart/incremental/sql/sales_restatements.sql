WITH
    entries AS (
        SELECT export_date, order_id,
            date_trunc('month', order_purchase_timestamp::TIMESTAMP)::DATE AS purchase_month,
            coalesce(sum(
                price::VARCHAR::DECIMAL(18, 2) + freight_value::VARCHAR::DECIMAL(18, 2)
            ), 0) AS amount
        FROM export_order_items JOIN export_orders USING (export_date, order_id)
        GROUP BY ALL),
    steps AS (
        SELECT export_date AS day, lag(export_date) OVER (ORDER BY export_date) AS day_before
        FROM (SELECT export_date FROM export_orders
            UNION SELECT export_date FROM export_order_items)
        QUALIFY day_before IS NOT NULL),
    compared AS (
        SELECT day, purchase_month, order_id,
            max(amount) FILTER (export_date = day_before) AS earlier,
            max(amount) FILTER (export_date = day) AS present
        FROM steps JOIN entries ON export_date IN (day, day_before)
        GROUP BY ALL)
SELECT day AS export_date, purchase_month,
    coalesce(sum(earlier), 0)::DECIMAL(28, 2) AS previous_revenue,
    count(*) FILTER (earlier IS NULL) AS added_orders,
    coalesce(sum(present) FILTER (earlier IS NULL), 0)::DECIMAL(28, 2) AS added_revenue,
    count(*) FILTER (present IS NULL) AS removed_orders,
    coalesce(sum(earlier) FILTER (present IS NULL), 0)::DECIMAL(28, 2) AS removed_revenue,
    count(*) FILTER (present <> earlier) AS changed_orders,
    coalesce(sum(present - earlier), 0)::DECIMAL(28, 2) AS changed_revenue,
    coalesce(sum(present), 0)::DECIMAL(28, 2) AS revenue
FROM compared
GROUP BY day, purchase_month
