SELECT customer_unique_id, (max(last_day) OVER () - last_day)::INT AS recency_days,
       frequency, monetary,
       (1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM (SELECT customer_unique_id, max(purchased_date) AS last_day,
             count(DISTINCT order_id) AS frequency,
             coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS monetary
      FROM sales_with_dimensions
      WHERE customer_unique_id IS NOT NULL AND purchased_date IS NOT NULL
      GROUP BY customer_unique_id)
