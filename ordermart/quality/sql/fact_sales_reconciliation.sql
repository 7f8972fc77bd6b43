WITH raw AS (
    SELECT seller_id, count(*) AS raw_lines, count(*) FILTER (dropped) AS dropped_lines,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS raw_amount,
           coalesce(sum(amount) FILTER (dropped), 0)::DECIMAL(28, 2) AS dropped_amount
    FROM (SELECT seller_id, price + freight_value AS amount,
                 NOT EXISTS (SELECT 1 FROM stg_orders WHERE order_id = i.order_id) AS dropped
          FROM stg_order_items i)
    GROUP BY seller_id),
compared AS (
    SELECT raw.*, count(order_id) AS fact_lines,
           coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS fact_amount
    FROM raw LEFT JOIN fact_sales f ON f.seller_id IS NOT DISTINCT FROM raw.seller_id
    GROUP BY ALL)
SELECT seller_id, raw_lines, dropped_lines, fact_lines - raw_lines + dropped_lines AS added_lines,
       fact_lines, raw_amount, dropped_amount,
       (fact_amount - raw_amount + dropped_amount)::DECIMAL(28, 2) AS added_amount, fact_amount
FROM compared
