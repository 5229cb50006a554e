WITH t0 AS (SELECT max(modified_ts) AS t FROM stage_files),
cur AS (
  SELECT file_id, file_name, file_size, modified_ts, checksum FROM (
    SELECT s.*, row_number() OVER (PARTITION BY file_name ORDER BY modified_ts DESC, file_id DESC) AS rn
    FROM stage_files s WHERE modified_ts <= (SELECT t FROM t0)
  ) WHERE rn = 1
),
recs AS (
SELECT file_id, 'regions' AS tbl, count(*) AS records FROM raw_regions GROUP BY file_id
  UNION ALL SELECT file_id, 'categories' AS tbl, count(*) AS records FROM raw_categories GROUP BY file_id
  UNION ALL SELECT file_id, 'suppliers' AS tbl, count(*) AS records FROM raw_suppliers GROUP BY file_id
  UNION ALL SELECT file_id, 'products' AS tbl, count(*) AS records FROM raw_products GROUP BY file_id
  UNION ALL SELECT file_id, 'customers' AS tbl, count(*) AS records FROM raw_customers GROUP BY file_id
  UNION ALL SELECT file_id, 'orders' AS tbl, count(*) AS records FROM raw_orders GROUP BY file_id
  UNION ALL SELECT file_id, 'order_items' AS tbl, count(*) AS records FROM raw_order_items GROUP BY file_id
),
m AS (SELECT *, CASE WHEN starts_with(file_name, 'regions.csv') THEN 'regions' WHEN starts_with(file_name, 'categories.csv') THEN 'categories' WHEN starts_with(file_name, 'suppliers.csv') THEN 'suppliers' WHEN starts_with(file_name, 'products.csv') THEN 'products' WHEN starts_with(file_name, 'customers.csv') THEN 'customers' WHEN starts_with(file_name, 'orders.csv') THEN 'orders' WHEN starts_with(file_name, 'order_items.csv') THEN 'order_items' END AS tbl FROM cur)

SELECT 'stg_' || m.tbl AS table_name, m.file_name, m.file_id, ends_with(m.file_name, '.gz') AS compressed,
       CAST(coalesce(r.records, 0) AS BIGINT) AS records
FROM m LEFT JOIN recs r ON r.file_id = m.file_id AND r.tbl = m.tbl
WHERE m.tbl IS NOT NULL
