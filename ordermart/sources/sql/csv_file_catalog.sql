SELECT file_id, drop_name, file_path, table_name, strlen(content) AS size_bytes,
       if(lag(file_id) OVER arrival IS NULL, 'create', 'reload') AS load_mode,
       lead(file_id) OVER arrival IS NULL AS is_current
FROM (SELECT *, replace(replace(file_path, '.csv', ''), '_dataset', '') AS table_name
      FROM landed_files WHERE file_path LIKE '%.csv' AND file_path NOT LIKE '%/%')
WINDOW arrival AS (PARTITION BY table_name ORDER BY landed_at, file_id)
