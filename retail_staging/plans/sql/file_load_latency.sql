WITH p AS (
  SELECT table_name, file_name, checksum, min(file_modified) AS file_modified,
         min(load_time) FILTER (WHERE status = 'LOADED') AS loaded_at, count(DISTINCT run_start_ts) AS runs
  FROM load_ledger GROUP BY 1, 2, 3)
SELECT p.table_name, p.file_name, p.checksum, p.file_modified, p.loaded_at,
  CAST(epoch_us(p.loaded_at) - epoch_us(p.file_modified) AS DOUBLE) / 6e7 AS latency_minutes,
  CAST((SELECT count(*) FROM load_ledger l WHERE l.table_name = p.table_name AND l.file_name = p.file_name AND l.checksum = p.checksum
        AND l.status = 'LOAD_FAILED' AND l.load_time < p.loaded_at) AS BIGINT) AS failed_before,
  CAST(p.runs AS BIGINT) AS runs
FROM p WHERE p.loaded_at IS NOT NULL
