SELECT year, category,
       row_number() OVER (category_year ORDER BY revenue DESC, product_id)::INT AS position,
       product_id, line_count, revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER category_year, 0)::DOUBLE AS revenue_share
FROM (SELECT year(purchased_date)::INT AS year, category, product_id, count(*) AS line_count,
             coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue
      FROM sales_with_dimensions
      WHERE product_id IS NOT NULL AND purchased_date IS NOT NULL
      GROUP BY ALL)
WINDOW category_year AS (PARTITION BY year, category)
QUALIFY position <= 10
