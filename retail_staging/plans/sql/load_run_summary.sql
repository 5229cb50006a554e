SELECT run_start_ts, CAST(count(DISTINCT table_name) AS BIGINT) AS tables_tried, CAST(count(*) AS BIGINT) AS files_tried,
  CAST(count(*) FILTER (WHERE status = 'LOAD_FAILED') AS BIGINT) AS files_failed,
  CAST(sum(row_count) AS BIGINT) AS rows_loaded, CAST(sum(row_parsed) AS BIGINT) AS rows_parsed,
  CAST(epoch_us(max(load_time)) - epoch_us(run_start_ts) AS DOUBLE) / 1e6 AS duration_s,
  coalesce(list_sort(list(DISTINCT table_name) FILTER (WHERE status = 'LOAD_FAILED')), []) AS failed_tables
FROM load_ledger GROUP BY run_start_ts
