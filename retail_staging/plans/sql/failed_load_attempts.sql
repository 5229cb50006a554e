WITH f AS (
  SELECT table_name, file_name, checksum, count(*) AS attempts, min(load_time) AS first_failed, max(load_time) AS last_failed,
         arg_min(first_error_message, (load_time, run_start_ts, first_error_message)) AS first_error
  FROM load_ledger WHERE status = 'LOAD_FAILED' GROUP BY 1, 2, 3),
fx AS (
  SELECT f.table_name, f.file_name, f.checksum, min(l.load_time) AS fixed_at
  FROM f JOIN load_ledger l ON l.table_name = f.table_name AND l.file_name = f.file_name
  WHERE l.status = 'LOADED' AND l.load_time >= f.first_failed GROUP BY 1, 2, 3)
SELECT f.table_name, f.file_name, f.checksum, CAST(f.attempts AS BIGINT) AS attempts, f.first_failed, f.last_failed, f.first_error,
       fx.fixed_at, fx.fixed_at IS NOT NULL AS fixed
FROM f LEFT JOIN fx USING (table_name, file_name, checksum)
