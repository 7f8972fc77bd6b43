WITH calendar AS (
    SELECT unnest(generate_series(min(purchased_date), max(purchased_date), INTERVAL 1 DAY))::DATE
           AS date_day
    FROM fact_sales),
daily AS (
    SELECT date_day, isodow(date_day) >= 6 AS is_weekend, count(purchased_date) AS line_count,
           coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue
    FROM calendar LEFT JOIN fact_sales ON purchased_date = date_day
    GROUP BY ALL)
SELECT *,
       sum(revenue) OVER (ORDER BY date_day ROWS 6 PRECEDING)::DECIMAL(28, 2) AS revenue_7d,
       sum(revenue) OVER (PARTITION BY year(date_day) ORDER BY date_day)::DECIMAL(28, 2)
           AS revenue_ytd
FROM daily
