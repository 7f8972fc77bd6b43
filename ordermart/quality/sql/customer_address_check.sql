WITH places AS (
    SELECT zip_code_prefix AS zip,
        nullif(trim(regexp_replace(lower(strip_accents(state)), ' +', ' ', 'g'), ' '), '') AS state,
        nullif(trim(regexp_replace(lower(strip_accents(city)), ' +', ' ', 'g'), ' '), '') AS city
    FROM stg_geolocation),
customers AS (
    SELECT DISTINCT *,
        nullif(trim(regexp_replace(lower(strip_accents(customer_state)), ' +', ' ', 'g'), ' '), '')
            AS own_state,
        nullif(trim(regexp_replace(lower(strip_accents(customer_city)), ' +', ' ', 'g'), ' '), '')
            AS own_city
    FROM stg_customers)
SELECT *
FROM (SELECT customer_id, zip_code_prefix, customer_city, customer_state,
             CASE WHEN NOT EXISTS (FROM places WHERE zip = zip_code_prefix) THEN 'zip'
                  WHEN NOT EXISTS (FROM places WHERE zip = zip_code_prefix AND state = own_state)
                      THEN 'state'
                  WHEN NOT EXISTS (FROM places WHERE zip = zip_code_prefix AND city = own_city)
                      THEN 'city' END AS problem
      FROM customers)
WHERE problem IS NOT NULL
