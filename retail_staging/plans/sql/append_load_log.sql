WITH runs AS (SELECT run_start_ts, count(*) AS n, max(load_time) AS load_end_ts FROM load_ledger GROUP BY run_start_ts),
offs AS (SELECT run_start_ts, load_end_ts, coalesce(sum(n) OVER (ORDER BY run_start_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off FROM runs),
log AS (
  SELECT CAST(o.off + row_number() OVER (PARTITION BY l.run_start_ts ORDER BY l.table_name, l.file_name, l.checksum, l.load_time) AS BIGINT) AS log_id,
         l.table_name, l.stage_location AS stage_path, l.row_count AS rows_loaded, l.row_parsed AS rows_parsed, l.status,
         l.first_error_message AS error_message, l.run_start_ts AS load_start_ts, o.load_end_ts
  FROM load_ledger l JOIN offs o USING (run_start_ts))
SELECT * FROM log
