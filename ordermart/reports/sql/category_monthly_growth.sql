WITH monthly AS (
    SELECT category, date_trunc('month', purchased_date)::DATE AS purchase_month,
           coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue
    FROM sales_with_dimensions
    WHERE purchased_date IS NOT NULL
    GROUP BY ALL)
SELECT n.*,
       coalesce(m.revenue, 0) AS previous_month_revenue,
       coalesce(y.revenue, 0) AS previous_year_revenue,
       CASE WHEN m.revenue > 0 THEN (n.revenue - m.revenue) / m.revenue END AS month_growth,
       CASE WHEN y.revenue > 0 THEN (n.revenue - y.revenue) / y.revenue END AS year_growth
FROM monthly n
LEFT JOIN monthly m
       ON m.category = n.category AND m.purchase_month = n.purchase_month - INTERVAL 1 MONTH
LEFT JOIN monthly y
       ON y.category = n.category AND y.purchase_month = n.purchase_month - INTERVAL 12 MONTH
