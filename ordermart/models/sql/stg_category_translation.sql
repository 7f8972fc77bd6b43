SELECT * FROM raw_category_translation AS t(category_name, category_name_english)
