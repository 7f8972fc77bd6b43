SELECT order_id, coalesce(charged, 0)::DECIMAL(28, 2) AS items_total,
       coalesce(paid, 0)::DECIMAL(28, 2) AS paid_total,
       (paid_total - items_total)::DECIMAL(28, 2) AS difference,
       CASE WHEN paid IS NULL THEN 'no_payment' WHEN charged IS NULL THEN 'no_items'
            WHEN paid > charged THEN 'overpaid' ELSE 'underpaid' END AS finding
FROM (SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS charged
      FROM stg_order_items GROUP BY order_id)
FULL JOIN (SELECT order_id, sum(coalesce(payment_value::VARCHAR::DECIMAL(18, 2), 0)) AS paid
           FROM stg_payments GROUP BY order_id) USING (order_id)
WHERE order_id IS NOT NULL AND paid IS DISTINCT FROM charged
