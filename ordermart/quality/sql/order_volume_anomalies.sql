WITH
    calendar AS (
        SELECT unnest(generate_series(
            min(purchased_at::DATE), max(purchased_at::DATE), INTERVAL 1 DAY
        ))::DATE AS date_day
        FROM stg_orders),
    daily AS (
        SELECT date_day, count(DISTINCT order_id) AS order_count
        FROM calendar LEFT JOIN stg_orders ON purchased_at::DATE = date_day
        GROUP BY date_day)
SELECT d.date_day, d.order_count, median(earlier.order_count) AS usual_orders,
    if(d.order_count < usual_orders, 'low', 'high') AS direction
FROM daily d
JOIN daily earlier ON d.date_day - earlier.date_day IN (7, 14, 21, 28, 35, 42, 49, 56)
GROUP BY d.date_day, d.order_count
HAVING count(*) >= 4 AND pow(d.order_count - usual_orders, 2) > 16 * greatest(usual_orders, 1)
