WITH t0 AS (SELECT max(modified_ts) AS t FROM stage_files),
cur AS (
  SELECT file_id, file_name, file_size, modified_ts, checksum FROM (
    SELECT s.*, row_number() OVER (PARTITION BY file_name ORDER BY modified_ts DESC, file_id DESC) AS rn
    FROM stage_files s WHERE modified_ts <= (SELECT t FROM t0)
  ) WHERE rn = 1
),
files AS (SELECT * FROM cur WHERE starts_with(file_name, 'categories.csv')),
txt_categories AS (SELECT r.file_id, r.line_no, r.category_id AS raw_category_id, r.category_name AS raw_category_name, r.category_description AS raw_category_description, CASE WHEN r.category_id IN ('', 'null', 'NULL') THEN NULL ELSE r.category_id END AS category_id, CASE WHEN r.category_name IN ('', 'null', 'NULL') THEN NULL ELSE r.category_name END AS category_name, CASE WHEN r.category_description IN ('', 'null', 'NULL') THEN NULL ELSE r.category_description END AS category_description FROM raw_categories r JOIN files f USING (file_id)),
why_categories AS (SELECT *, CASE WHEN category_id IS NULL THEN NULL WHEN NOT regexp_matches(category_id, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(category_id AS DECIMAL(38,0)) IS NULL OR try_cast(category_id AS DECIMAL(38,0)) < -9223372036854775808 OR try_cast(category_id AS DECIMAL(38,0)) > 9223372036854775807 THEN 'range' END AS w_category_id, CASE WHEN category_name IS NOT NULL AND length(category_name) > 100 THEN 'length' END AS w_category_name, CASE WHEN category_description IS NOT NULL AND length(category_description) > 1000 THEN 'length' END AS w_category_description FROM txt_categories),
conv_categories AS (SELECT file_id, line_no, CASE WHEN w_category_id IS NULL AND category_id IS NOT NULL THEN CAST(try_cast(category_id AS DECIMAL(38,0)) AS BIGINT) END AS category_id, CASE WHEN w_category_name IS NULL THEN category_name END AS category_name, CASE WHEN w_category_description IS NULL THEN category_description END AS category_description, (CASE WHEN w_category_id IS NOT NULL THEN 'category_id' WHEN w_category_name IS NOT NULL THEN 'category_name' WHEN w_category_description IS NOT NULL THEN 'category_description' END) IS NOT NULL AS bad, CASE WHEN w_category_id IS NOT NULL THEN 'category_id' WHEN w_category_name IS NOT NULL THEN 'category_name' WHEN w_category_description IS NOT NULL THEN 'category_description' END AS bad_column, CAST((CASE WHEN w_category_id IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_category_name IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_category_description IS NOT NULL THEN 1 ELSE 0 END) AS INTEGER) AS bad_fields, rank() OVER (PARTITION BY file_id ORDER BY line_no) AS rn FROM why_categories)

SELECT c.category_id, c.category_name, c.category_description, f.file_name AS stg_file_name, CAST(c.rn AS BIGINT) AS stg_row_number,
       CAST((SELECT t FROM t0) AS TIMESTAMP) AS stg_load_ts
FROM conv_categories c JOIN files f USING (file_id)
WHERE NOT EXISTS (SELECT 1 FROM conv_categories WHERE bad)
