SELECT file_id, position::INT AS position, column_name, count(*) AS value_count,
       count(*) - count(cell) AS missing_count,
       CASE WHEN bool_and(fits_integer AND cell IS NOT NULL) THEN 'bigint'
            WHEN bool_and(fits_number) THEN 'double' ELSE 'string' END AS inferred_type
FROM (SELECT r.file_id, generate_subscripts(h.fields, 1) AS position,
             unnest(h.fields) AS column_name, unnest(r.cells) AS cell,
             unnest(r.fits_integer) AS fits_integer, unnest(r.fits_number) AS fits_number
      FROM landed_records h JOIN landed_records r USING (file_id)
      WHERE h.file_path LIKE '%.csv' AND h.file_path NOT LIKE '%/%'
        AND h.record_number = 0 AND r.record_number > 0 AND len(r.fields) = len(h.fields))
GROUP BY ALL
