WITH t AS (SELECT max(load_time) AS t FROM load_ledger),
s AS (SELECT * FROM load_ledger WHERE load_time <= (SELECT t FROM t)),
p AS (SELECT table_name, max(load_time) FILTER (WHERE status = 'LOADED') AS last_success,
             max(file_modified) FILTER (WHERE status = 'LOADED') AS newest_file FROM s GROUP BY table_name)
SELECT p.table_name, p.last_success, p.newest_file,
  CAST(epoch_us((SELECT t FROM t)) - epoch_us(p.newest_file) AS DOUBLE) / 3.6e9 AS lag_hours,
  CAST((SELECT count(*) FROM s WHERE s.table_name = p.table_name AND s.status = 'LOAD_FAILED'
        AND (p.last_success IS NULL OR s.load_time > p.last_success)) AS BIGINT) AS failures_since
FROM p
