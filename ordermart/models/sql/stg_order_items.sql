-- Amounts pass through text so that they are rounded from their shortest decimal form.
SELECT * REPLACE (
    shipping_limit_date::TIMESTAMP AS shipping_limit_date,
    price::VARCHAR::DECIMAL(18, 2) AS price,
    freight_value::VARCHAR::DECIMAL(18, 2) AS freight_value)
FROM raw_order_items
