WITH
    agreed AS (
        SELECT payment_type, date_trunc('month', purchased_at) AS purchase_month,
            coalesce(nullif(payment_installments, 0), 1) AS months,
            CASE
                WHEN purchased_at IS NULL THEN 'undated'
                WHEN months NOT BETWEEN 1 AND date_diff('month', purchased_at, DATE '10000-01-01')
                    THEN 'impossible'
                ELSE 'scheduled'
            END AS plan,
            (payment_value::VARCHAR::DECIMAL(28, 2) * 100)::BIGINT AS cents
        FROM stg_payments
        LEFT JOIN (SELECT DISTINCT order_id, purchased_at FROM stg_orders) USING (order_id)
        WHERE payment_value IS NOT NULL),
    plans AS (
        SELECT *, if(plan = 'scheduled', purchase_month, NULL) AS first_month,
            if(plan = 'scheduled', months, 1) AS length
        FROM agreed),
    installments AS (SELECT *, unnest(range(length)) AS number FROM plans)
SELECT (first_month + to_months(number::INTEGER))::DATE AS due_month, payment_type, plan,
    count(*) AS installment_count,
    (sum(cents // length + if(number = 0, cents % length, 0))::DECIMAL(28) * 0.01)::DECIMAL(28, 2)
        AS amount_due
FROM installments
GROUP BY due_month, payment_type, plan
