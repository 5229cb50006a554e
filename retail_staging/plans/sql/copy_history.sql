SELECT table_name, stage_location, file_name, checksum, run_start_ts, load_time, row_count, row_parsed, status, first_error_message
FROM load_ledger WHERE upper(table_name) = 'STG_ORDERS' AND load_time >= TIMESTAMP '2025-01-01 00:00:00'
