WITH RECURSIVE links AS (
    SELECT a.product_id, b.product_id AS neighbour,
           count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS share
    FROM basket_members a JOIN basket_members b USING (order_id)
    WHERE a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id),
nodes AS (SELECT product_id, count(*) AS neighbour_count FROM links GROUP BY product_id),
scores(iteration, product_id, n, score) AS (
    SELECT 0, product_id, count(*) OVER (), 1 / count(*) OVER () FROM nodes
    UNION ALL
    SELECT iteration + 1, neighbour, n, 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN links USING (product_id)
    WHERE iteration < 20
    GROUP BY iteration, neighbour, n)
SELECT product_id, neighbour_count, score
FROM scores JOIN nodes USING (product_id)
WHERE iteration = 20
