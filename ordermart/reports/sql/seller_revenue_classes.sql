SELECT seller_id, revenue, position, through / total AS cumulative_share,
       CASE WHEN through - revenue < 0.80 * total THEN 'A'
            WHEN through - revenue < 0.95 * total THEN 'B' ELSE 'C' END AS revenue_class
FROM (SELECT *, row_number() OVER ranking AS position, sum(revenue) OVER ranking AS through,
             sum(revenue) OVER () AS total
      FROM (SELECT seller_id, sum(total_amount)::DECIMAL(28, 2) AS revenue
            FROM fact_sales WHERE seller_id IS NOT NULL GROUP BY seller_id)
      WHERE revenue > 0
      WINDOW ranking AS (ORDER BY revenue DESC, seller_id))
