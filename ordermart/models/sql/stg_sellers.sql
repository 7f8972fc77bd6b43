SELECT * FROM raw_sellers AS s(seller_id, zip_code_prefix, seller_city, seller_state)
