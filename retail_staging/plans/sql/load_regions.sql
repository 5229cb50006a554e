WITH t0 AS (SELECT max(modified_ts) AS t FROM stage_files),
cur AS (
  SELECT file_id, file_name, file_size, modified_ts, checksum FROM (
    SELECT s.*, row_number() OVER (PARTITION BY file_name ORDER BY modified_ts DESC, file_id DESC) AS rn
    FROM stage_files s WHERE modified_ts <= (SELECT t FROM t0)
  ) WHERE rn = 1
),
files AS (SELECT * FROM cur WHERE starts_with(file_name, 'regions.csv')),
txt_regions AS (SELECT r.file_id, r.line_no, r.region_id AS raw_region_id, r.region_name AS raw_region_name, r.region_code AS raw_region_code, CASE WHEN r.region_id IN ('', 'null', 'NULL') THEN NULL ELSE r.region_id END AS region_id, CASE WHEN r.region_name IN ('', 'null', 'NULL') THEN NULL ELSE r.region_name END AS region_name, CASE WHEN r.region_code IN ('', 'null', 'NULL') THEN NULL ELSE r.region_code END AS region_code FROM raw_regions r JOIN files f USING (file_id)),
why_regions AS (SELECT *, CASE WHEN region_id IS NULL THEN NULL WHEN NOT regexp_matches(region_id, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(region_id AS DECIMAL(38,0)) IS NULL OR try_cast(region_id AS DECIMAL(38,0)) < -9223372036854775808 OR try_cast(region_id AS DECIMAL(38,0)) > 9223372036854775807 THEN 'range' END AS w_region_id, CASE WHEN region_name IS NOT NULL AND length(region_name) > 100 THEN 'length' END AS w_region_name, CASE WHEN region_code IS NOT NULL AND length(region_code) > 10 THEN 'length' END AS w_region_code FROM txt_regions),
conv_regions AS (SELECT file_id, line_no, CASE WHEN w_region_id IS NULL AND region_id IS NOT NULL THEN CAST(try_cast(region_id AS DECIMAL(38,0)) AS BIGINT) END AS region_id, CASE WHEN w_region_name IS NULL THEN region_name END AS region_name, CASE WHEN w_region_code IS NULL THEN region_code END AS region_code, (CASE WHEN w_region_id IS NOT NULL THEN 'region_id' WHEN w_region_name IS NOT NULL THEN 'region_name' WHEN w_region_code IS NOT NULL THEN 'region_code' END) IS NOT NULL AS bad, CASE WHEN w_region_id IS NOT NULL THEN 'region_id' WHEN w_region_name IS NOT NULL THEN 'region_name' WHEN w_region_code IS NOT NULL THEN 'region_code' END AS bad_column, CAST((CASE WHEN w_region_id IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_region_name IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_region_code IS NOT NULL THEN 1 ELSE 0 END) AS INTEGER) AS bad_fields, rank() OVER (PARTITION BY file_id ORDER BY line_no) AS rn FROM why_regions)

SELECT c.region_id, c.region_name, c.region_code, f.file_name AS stg_file_name, CAST(c.rn AS BIGINT) AS stg_row_number,
       CAST((SELECT t FROM t0) AS TIMESTAMP) AS stg_load_ts
FROM conv_regions c JOIN files f USING (file_id)
WHERE NOT EXISTS (SELECT 1 FROM conv_regions WHERE bad)
