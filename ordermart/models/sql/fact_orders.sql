SELECT order_id, customer_id, order_status, purchased_at::DATE AS purchased_date,
       (SELECT count(*) FROM stg_order_items WHERE order_id = o.order_id) AS line_count,
       (SELECT count(DISTINCT seller_id)
        FROM stg_order_items WHERE order_id = o.order_id) AS seller_count,
       (SELECT coalesce(sum(price), 0) + coalesce(sum(freight_value), 0)
        FROM stg_order_items WHERE order_id = o.order_id)::DECIMAL(28, 2) AS items_total,
       (SELECT count(*) FROM stg_payments WHERE order_id = o.order_id) AS payment_count,
       (SELECT coalesce(sum(payment_value::VARCHAR::DECIMAL(18, 2)), 0)
        FROM stg_payments WHERE order_id = o.order_id)::DECIMAL(28, 2) AS paid_total,
       (SELECT count(*) FROM scored_reviews WHERE order_id = o.order_id) AS review_count,
       (SELECT avg(review_score) FROM scored_reviews WHERE order_id = o.order_id)
           AS mean_review_score
FROM (SELECT DISTINCT * FROM stg_orders) o
