WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, category_name_english AS category
    FROM basket_members JOIN dim_products USING (product_id)
    WHERE category_name_english <> 'Uncategorized'),
total AS (SELECT count(DISTINCT order_id) AS baskets FROM members),
occurrences(order_id, names) AS (
    SELECT DISTINCT order_id, []::VARCHAR[] FROM members
    UNION ALL
    SELECT order_id, list_append(names, category)
    FROM occurrences JOIN members USING (order_id)
    WHERE len(names) = 0 OR category > names[-1]
    QUALIFY count(*) OVER (PARTITION BY names, category)
            >= (SELECT greatest(5, baskets * 0.002) FROM total))
SELECT array_to_string(names, '|') AS categories, len(names)::INT AS set_size,
       count(*) AS order_count, count(*) / (SELECT baskets FROM total) AS support
FROM occurrences
WHERE len(names) > 0
GROUP BY names
