SELECT product_id, category_name,
       CASE WHEN trim(t.category_name_english, ' ') <> '' THEN trim(t.category_name_english, ' ')
            WHEN trim(category_name, ' ') <> '' THEN trim(category_name, ' ')
            ELSE 'Uncategorized' END AS category_name_english,
       p.* EXCLUDE (product_id, category_name)
FROM stg_products p LEFT JOIN stg_category_translation t USING (category_name)
