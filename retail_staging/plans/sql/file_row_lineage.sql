SELECT r.file_id, r.line_no, r.item_id, s.file_name AS stg_file_name,
       CAST(rank() OVER (PARTITION BY r.file_id ORDER BY r.line_no) AS BIGINT) AS stg_row_number
FROM raw_order_items r LEFT JOIN stage_files s USING (file_id)
