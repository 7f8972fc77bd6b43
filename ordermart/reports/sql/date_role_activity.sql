SELECT date_day, day_of_week,
       (SELECT count(*) FROM fact_sales WHERE purchased_date = date_day) AS purchased_lines,
       (SELECT count(*) FROM fact_sales WHERE delivered_date = date_day) AS delivered_lines,
       (SELECT count(*) FROM fact_sales WHERE estimated_delivery_date = date_day) AS promised_lines,
       (SELECT count(*) FROM fact_sales
        WHERE estimated_delivery_date = date_day
          AND (delivered_date IS NULL OR delivered_date > estimated_delivery_date)) AS missed_lines,
       (SELECT coalesce(sum(total_amount), 0)::DECIMAL(28, 2)
        FROM fact_sales WHERE purchased_date = date_day) AS purchased_revenue,
       (SELECT coalesce(sum(total_amount), 0)::DECIMAL(28, 2)
        FROM fact_sales WHERE delivered_date = date_day) AS delivered_revenue
FROM dim_date
