WITH t0 AS (SELECT max(modified_ts) AS t FROM stage_files),
cur AS (
  SELECT file_id, file_name, file_size, modified_ts, checksum FROM (
    SELECT s.*, row_number() OVER (PARTITION BY file_name ORDER BY modified_ts DESC, file_id DESC) AS rn
    FROM stage_files s WHERE modified_ts <= (SELECT t FROM t0)
  ) WHERE rn = 1
)

, files AS (SELECT * FROM cur WHERE starts_with(file_name, 'orders.csv')),
d AS (SELECT r.file_id,
        CASE WHEN regexp_matches(r.order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND r.order_date NOT IN ('', 'null', 'NULL')
             THEN CAST(try_strptime(r.order_date, '%Y-%m-%d') AS DATE) END AS od
      FROM raw_orders r JOIN files USING (file_id)),
per AS (SELECT d.file_id, count(*) AS records, count(od) AS dated,
          count(*) FILTER (WHERE date_diff('day', od, CAST(f.modified_ts AS DATE)) > 7) AS late,
          max(date_diff('day', od, CAST(f.modified_ts AS DATE))) AS max_lateness,
          count(*) FILTER (WHERE date_diff('day', od, CAST(f.modified_ts AS DATE)) < 0) AS future
        FROM d JOIN files f USING (file_id) GROUP BY d.file_id)
SELECT f.file_name, CAST(coalesce(records, 0) AS BIGINT) AS records, CAST(coalesce(dated, 0) AS BIGINT) AS dated,
       CAST(coalesce(late, 0) AS BIGINT) AS late, CAST(max_lateness AS INTEGER) AS max_lateness,
       CAST(coalesce(future, 0) AS BIGINT) AS future
FROM files f LEFT JOIN per USING (file_id)
