WITH bad AS (
{bad_value_report}
),
versions AS (
  SELECT file_id, 'stg_' || regexp_extract(file_name, '^(.*?)[.]csv', 1) AS table_name,
         CAST(date_trunc('month', modified_ts) AS DATE) AS month
  FROM stage_files),
arrived AS (SELECT table_name, month, count(*) AS files FROM versions GROUP BY ALL)
SELECT b.table_name, v.month, b.reason, count(*) AS bad_fields,
       count(DISTINCT (b.file_id, b.stg_row_number)) AS bad_records, count(DISTINCT b.file_id) AS bad_files,
       any_value(a.files) AS files
FROM bad b JOIN versions v USING (file_id) JOIN arrived a ON a.table_name = v.table_name AND a.month = v.month
GROUP BY 1, 2, 3
