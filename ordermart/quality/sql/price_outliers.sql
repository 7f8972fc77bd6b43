SELECT *, if(price > median_price, 'high', 'low') AS direction
FROM (SELECT order_id, order_item_id, product_id, seller_id, price
      FROM stg_order_items WHERE price > 0)
JOIN (SELECT product_id, median(price::DECIMAL(19, 3)) AS median_price
      FROM stg_order_items WHERE price > 0
      GROUP BY product_id HAVING count(*) >= 5) USING (product_id)
WHERE price > 5 * median_price OR 5 * price < median_price
