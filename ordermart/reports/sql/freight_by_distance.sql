SELECT *, freight_total / nullif(price_total, 0) AS freight_ratio
FROM (SELECT (floor(km / 100) * 100)::INT AS band_km, count(*) AS line_count, avg(km) AS mean_km,
             coalesce(sum(price), 0)::DECIMAL(28, 2) AS price_total,
             coalesce(sum(freight_value), 0)::DECIMAL(28, 2) AS freight_total
      FROM sales_with_distance
      GROUP BY ALL)
