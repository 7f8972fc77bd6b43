SELECT CASE grouping(y, q, m) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year'
            ELSE 'all' END AS period_level,
       grouping(customer_state) = 1 AS all_states,
       y::INT AS year, q::INT AS quarter, m::INT AS month, customer_state,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_unique_id) AS buyer_count,
       coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue
FROM (SELECT *, year(purchased_date) AS y, quarter(purchased_date) AS q, month(purchased_date) AS m
      FROM sales_with_dimensions)
GROUP BY ROLLUP (y, q, m), ROLLUP (customer_state)
HAVING count(*) > 0
