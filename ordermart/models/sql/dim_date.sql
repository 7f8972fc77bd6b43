SELECT DISTINCT date_day,
       year(date_day)::INT AS year, month(date_day)::INT AS month,
       day(date_day)::INT AS day_of_month, dayofweek(date_day)::INT AS day_of_week,
       quarter(date_day)::INT AS quarter,
       rpad(dayname(date_day), 9, ' ') AS day_name, rpad(monthname(date_day), 9, ' ') AS month_name,
       isodow(date_day) >= 6 AS is_weekend
FROM (SELECT unnest([purchased_at, delivered_to_customer_at, estimated_delivery_at])::DATE
             AS date_day
      FROM stg_orders)
WHERE date_day IS NOT NULL
