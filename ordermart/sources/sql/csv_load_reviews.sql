SELECT file_id, cells[1] AS review_id, cells[2] AS order_id,
       try_cast(cells[3] AS BIGINT) AS review_score,
       cells[4] AS review_comment_title, cells[5] AS review_comment_message,
       cells[6] AS review_creation_date, cells[7] AS review_answer_timestamp
FROM export_headers JOIN landed_records USING (file_id)
WHERE table_name = 'raw_order_reviews' AND header = declared
  AND record_number > 0 AND len(cells) = 7 AND fits_integer[3]
