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
tot AS (SELECT file_id, sum(records) AS records FROM recs GROUP BY file_id)

SELECT c.file_name, c.file_id, c.file_size, c.modified_ts, CAST(coalesce(t.records, 0) AS BIGINT) AS records
FROM cur c LEFT JOIN tot t USING (file_id) WHERE (CASE WHEN starts_with(c.file_name, 'regions.csv') THEN 'regions' WHEN starts_with(c.file_name, 'categories.csv') THEN 'categories' WHEN starts_with(c.file_name, 'suppliers.csv') THEN 'suppliers' WHEN starts_with(c.file_name, 'products.csv') THEN 'products' WHEN starts_with(c.file_name, 'customers.csv') THEN 'customers' WHEN starts_with(c.file_name, 'orders.csv') THEN 'orders' WHEN starts_with(c.file_name, 'order_items.csv') THEN 'order_items' END) IS NULL
