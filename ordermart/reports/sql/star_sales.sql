SELECT year(purchased_date)::INT AS year, month(purchased_date)::INT AS month,
       category, seller_state, customer_state,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       coalesce(sum(price), 0)::DECIMAL(28, 2) AS price_total,
       coalesce(sum(freight_value), 0)::DECIMAL(28, 2) AS freight_total,
       coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue
FROM sales_with_dimensions
GROUP BY ALL
