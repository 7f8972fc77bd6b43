WITH purchases AS (
    SELECT customer_unique_id, purchased_at,
           date_trunc('month', min(purchased_at) OVER (PARTITION BY customer_unique_id))::DATE
               AS cohort_month
    FROM orders_with_customer
    WHERE customer_unique_id IS NOT NULL AND purchased_at IS NOT NULL)
SELECT *, active_buyers / cohort_size AS retention
FROM (SELECT cohort_month,
             date_diff('month', cohort_month, purchased_at::DATE)::INT AS months_since,
             count(DISTINCT customer_unique_id) AS active_buyers
      FROM purchases GROUP BY ALL)
JOIN (SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size
      FROM purchases GROUP BY ALL) USING (cohort_month)
