SELECT file_id,
       CASE WHEN NOT fits THEN 'bad_header' WHEN bad = 0 THEN 'loaded' ELSE 'bad_records' END
           AS status,
       if(fits, records, NULL) AS record_count, if(fits, bad, NULL) AS bad_records,
       if(status = 'loaded', records, 0) AS loaded_rows
FROM (SELECT h.file_id, header = declared AS fits, count(record_number) AS records,
             count(record_number) FILTER (
                 len(cells) <> 7 OR NOT (fits_integer[2] AND fits_number[6] AND fits_number[7])
                 OR cells[5] IS DISTINCT FROM
                    strftime(try_cast(cells[5] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')) AS bad
      FROM export_headers h
      LEFT JOIN landed_records r ON r.file_id = h.file_id AND record_number > 0
      WHERE table_name = 'raw_order_items'
      GROUP BY ALL)
