WITH t0 AS (SELECT max(modified_ts) AS t FROM stage_files),
cur AS (
  SELECT file_id, file_name, file_size, modified_ts, checksum FROM (
    SELECT s.*, row_number() OVER (PARTITION BY file_name ORDER BY modified_ts DESC, file_id DESC) AS rn
    FROM stage_files s WHERE modified_ts <= (SELECT t FROM t0)
  ) WHERE rn = 1
),
files AS (SELECT * FROM cur WHERE starts_with(file_name, 'suppliers.csv')),
txt_suppliers AS (SELECT r.file_id, r.line_no, r.supplier_id AS raw_supplier_id, r.supplier_name AS raw_supplier_name, r.contact_email AS raw_contact_email, r.phone AS raw_phone, CASE WHEN r.supplier_id IN ('', 'null', 'NULL') THEN NULL ELSE r.supplier_id END AS supplier_id, CASE WHEN r.supplier_name IN ('', 'null', 'NULL') THEN NULL ELSE r.supplier_name END AS supplier_name, CASE WHEN r.contact_email IN ('', 'null', 'NULL') THEN NULL ELSE r.contact_email END AS contact_email, CASE WHEN r.phone IN ('', 'null', 'NULL') THEN NULL ELSE r.phone END AS phone FROM raw_suppliers r JOIN files f USING (file_id)),
why_suppliers AS (SELECT *, CASE WHEN supplier_id IS NULL THEN NULL WHEN NOT regexp_matches(supplier_id, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(supplier_id AS DECIMAL(38,0)) IS NULL OR try_cast(supplier_id AS DECIMAL(38,0)) < -9223372036854775808 OR try_cast(supplier_id AS DECIMAL(38,0)) > 9223372036854775807 THEN 'range' END AS w_supplier_id, CASE WHEN supplier_name IS NOT NULL AND length(supplier_name) > 200 THEN 'length' END AS w_supplier_name, CASE WHEN contact_email IS NOT NULL AND length(contact_email) > 200 THEN 'length' END AS w_contact_email, CASE WHEN phone IS NOT NULL AND length(phone) > 50 THEN 'length' END AS w_phone FROM txt_suppliers),
conv_suppliers AS (SELECT file_id, line_no, CASE WHEN w_supplier_id IS NULL AND supplier_id IS NOT NULL THEN CAST(try_cast(supplier_id AS DECIMAL(38,0)) AS BIGINT) END AS supplier_id, CASE WHEN w_supplier_name IS NULL THEN supplier_name END AS supplier_name, CASE WHEN w_contact_email IS NULL THEN contact_email END AS contact_email, CASE WHEN w_phone IS NULL THEN phone END AS phone, (CASE WHEN w_supplier_id IS NOT NULL THEN 'supplier_id' WHEN w_supplier_name IS NOT NULL THEN 'supplier_name' WHEN w_contact_email IS NOT NULL THEN 'contact_email' WHEN w_phone IS NOT NULL THEN 'phone' END) IS NOT NULL AS bad, CASE WHEN w_supplier_id IS NOT NULL THEN 'supplier_id' WHEN w_supplier_name IS NOT NULL THEN 'supplier_name' WHEN w_contact_email IS NOT NULL THEN 'contact_email' WHEN w_phone IS NOT NULL THEN 'phone' END AS bad_column, CAST((CASE WHEN w_supplier_id IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_supplier_name IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_contact_email IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_phone IS NOT NULL THEN 1 ELSE 0 END) AS INTEGER) AS bad_fields, rank() OVER (PARTITION BY file_id ORDER BY line_no) AS rn FROM why_suppliers)

SELECT c.supplier_id, c.supplier_name, c.contact_email, c.phone, f.file_name AS stg_file_name, CAST(c.rn AS BIGINT) AS stg_row_number,
       CAST((SELECT t FROM t0) AS TIMESTAMP) AS stg_load_ts
FROM conv_suppliers c JOIN files f USING (file_id)
WHERE NOT EXISTS (SELECT 1 FROM conv_suppliers WHERE bad)
