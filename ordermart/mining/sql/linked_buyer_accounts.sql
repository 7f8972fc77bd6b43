WITH RECURSIVE authors AS (
    SELECT DISTINCT review_id, customer_unique_id AS buyer
    FROM raw_order_reviews JOIN orders_with_customer USING (order_id)
    WHERE customer_unique_id IS NOT NULL),
reach(customer_unique_id, buyer) AS (
    SELECT customer_unique_id, customer_unique_id
    FROM raw_customers WHERE customer_unique_id IS NOT NULL
    UNION
    SELECT customer_unique_id, b.buyer
    FROM reach JOIN authors a USING (buyer) JOIN authors b USING (review_id))
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT customer_unique_id, min(buyer) AS group_id FROM reach GROUP BY customer_unique_id)
