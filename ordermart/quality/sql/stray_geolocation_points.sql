WITH
    observed AS (
        SELECT zip_code_prefix, g.latitude, g.longitude, home.latitude AS home_north,
            home.longitude AS home_east, count(*) AS row_count
        FROM stg_geolocation g JOIN dim_geography home USING (zip_code_prefix)
        WHERE point_count >= 3 AND g.latitude IS NOT NULL AND g.longitude IS NOT NULL
        GROUP BY ALL),
    readings AS (
        SELECT *, unnest(['as_given', 'swapped', 'wrong_sign']) AS reading,
            unnest([latitude, longitude, abs(latitude) * sign(home_north)]) AS north,
            unnest([longitude, latitude, abs(longitude) * sign(home_east)]) AS east
        FROM observed),
    distances AS (
        SELECT *, 2 * 6371 * asin(sqrt(greatest(0, least(1,
            pow(sin(radians(home_north - north) / 2), 2)
            + cos(radians(north)) * cos(radians(home_north))
                * pow(sin(radians(home_east - east) / 2), 2))))) AS distance
        FROM readings)
SELECT zip_code_prefix, latitude, longitude,
    if(latitude = 0 OR longitude = 0, 'zero',
        coalesce(min(reading) FILTER (distance <= 100), 'unknown')) AS cause,
    max(distance) FILTER (reading = 'as_given') AS km, row_count
FROM distances
GROUP BY zip_code_prefix, latitude, longitude, row_count
HAVING km > 100
