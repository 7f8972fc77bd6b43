SELECT 'stg_orders' AS model, 'order_status' AS column_name, order_status AS bad_value,
       count(*) AS row_count
FROM stg_orders
WHERE order_status NOT IN ('delivered', 'shipped', 'canceled', 'unavailable',
                           'processing', 'invoiced', 'created', 'approved')
GROUP BY order_status
UNION ALL
SELECT 'stg_payments', 'payment_type', payment_type, count(*)
FROM stg_payments
WHERE payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')
GROUP BY payment_type
UNION ALL
SELECT 'stg_reviews', 'review_score', review_score::VARCHAR, count(*)
FROM stg_reviews
WHERE review_score NOT BETWEEN 1 AND 5
GROUP BY review_score
