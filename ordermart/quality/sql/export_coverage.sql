WITH
    o AS (SELECT order_id, count(*) AS n FROM raw_orders GROUP BY order_id),
    l AS (SELECT order_id, count(*) AS n FROM raw_order_items GROUP BY order_id),
    p AS (SELECT order_id, count(*) AS n FROM raw_order_payments GROUP BY order_id),
    r AS (SELECT order_id, count(*) AS n FROM raw_order_reviews GROUP BY order_id)
SELECT o.n IS NOT NULL AS has_order, l.n IS NOT NULL AS has_line,
    p.n IS NOT NULL AS has_payment, r.n IS NOT NULL AS has_review, count(*) AS order_ids,
    coalesce(sum(o.n), 0)::BIGINT AS order_rows, coalesce(sum(l.n), 0)::BIGINT AS line_rows,
    coalesce(sum(p.n), 0)::BIGINT AS payment_rows, coalesce(sum(r.n), 0)::BIGINT AS review_rows
FROM o FULL JOIN l USING (order_id) FULL JOIN p USING (order_id) FULL JOIN r USING (order_id)
WHERE order_id IS NOT NULL
GROUP BY has_order, has_line, has_payment, has_review
