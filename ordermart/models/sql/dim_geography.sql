WITH points AS (
    SELECT *, latitude IS NOT NULL AND longitude IS NOT NULL AS located,
           count(city) OVER (PARTITION BY zip_code_prefix, city) AS city_votes,
           count(state) OVER (PARTITION BY zip_code_prefix, state) AS state_votes
    FROM (SELECT DISTINCT * FROM stg_geolocation WHERE zip_code_prefix IS NOT NULL))
SELECT zip_code_prefix, count(*) FILTER (located) AS point_count,
       median(latitude) FILTER (located) AS latitude,
       median(longitude) FILTER (located) AS longitude,
       first(city ORDER BY city_votes DESC, city) AS city,
       first(state ORDER BY state_votes DESC, state) AS state
FROM points
GROUP BY zip_code_prefix
