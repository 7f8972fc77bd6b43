SELECT file_id, table_name,
       CASE WHEN header = [] THEN 'empty' WHEN header = declared THEN 'ok'
            WHEN list_sort(header) = list_sort(declared) THEN 'reordered'
            ELSE 'mismatch' END AS status,
       coalesce(array_to_string([c FOR c IN declared IF NOT list_contains(header, c)], ','), '')
           AS missing_columns,
       coalesce(array_to_string([c FOR c IN header IF NOT list_contains(declared, c)], ','), '')
           AS extra_columns
FROM export_headers
