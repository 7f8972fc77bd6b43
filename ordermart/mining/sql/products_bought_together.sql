WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM basket_members)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.n AS a_orders, b.n AS b_orders,
       count(*) * (SELECT count(DISTINCT order_id) FROM basket_members) / (a.n * b.n) AS lift
FROM counted a JOIN counted b USING (order_id)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n
HAVING count(*) >= 2
