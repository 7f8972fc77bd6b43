-- Every record of every landed file: its fields as written, and with missing values as nulls.
SELECT *,
       [if(f IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
                 '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'),
           NULL, f)
        FOR f IN fields] AS cells,
       [coalesce(regexp_full_match(c, '[+-]?\d{1,18}'), true) FOR c IN cells] AS fits_integer,
       [coalesce(regexp_full_match(c, '[+-]?\d+(\.\d*)?([eE][+-]?\d+)?'), true)
        FOR c IN cells] AS fits_number
FROM (SELECT file_id, file_path, record_number,
             [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
              FOR f IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
      FROM (SELECT file_id, file_path, unnest(records) AS record,
                   generate_subscripts(records, 1) - 1 AS record_number
            FROM (SELECT *, regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\r\n])+')
                            AS records
                  FROM landed_files)))
