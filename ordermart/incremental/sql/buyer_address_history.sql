WITH moves AS (
    SELECT *, [zip_code_prefix, customer_state] IS DISTINCT FROM
              lag([zip_code_prefix, customer_state])
                  OVER (PARTITION BY customer_unique_id ORDER BY purchased_at, order_id) AS moved
    FROM orders_with_customer
    WHERE customer_unique_id IS NOT NULL AND purchased_at IS NOT NULL),
periods AS (
    SELECT customer_unique_id, period_number, zip_code_prefix, customer_state,
           count(*) AS order_count, min(purchased_at) AS valid_from
    FROM (SELECT *, sum(moved::INT)
                        OVER (PARTITION BY customer_unique_id ORDER BY purchased_at, order_id)::INT
                        AS period_number
          FROM moves)
    GROUP BY ALL)
SELECT *, lead(valid_from) OVER timeline AS valid_to,
       lead(valid_from) OVER timeline IS NULL AS is_current
FROM periods
WINDOW timeline AS (PARTITION BY customer_unique_id ORDER BY period_number)
