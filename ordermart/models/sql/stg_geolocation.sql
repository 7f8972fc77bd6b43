SELECT * FROM raw_geolocation AS g(zip_code_prefix, latitude, longitude, city, state)
