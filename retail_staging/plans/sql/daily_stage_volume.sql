WITH recs AS (
SELECT file_id, 'regions' AS tbl, count(*) AS records FROM raw_regions GROUP BY file_id
  UNION ALL SELECT file_id, 'categories' AS tbl, count(*) AS records FROM raw_categories GROUP BY file_id
  UNION ALL SELECT file_id, 'suppliers' AS tbl, count(*) AS records FROM raw_suppliers GROUP BY file_id
  UNION ALL SELECT file_id, 'products' AS tbl, count(*) AS records FROM raw_products GROUP BY file_id
  UNION ALL SELECT file_id, 'customers' AS tbl, count(*) AS records FROM raw_customers GROUP BY file_id
  UNION ALL SELECT file_id, 'orders' AS tbl, count(*) AS records FROM raw_orders GROUP BY file_id
  UNION ALL SELECT file_id, 'order_items' AS tbl, count(*) AS records FROM raw_order_items GROUP BY file_id
),
tot AS (SELECT file_id, sum(records) AS records FROM recs GROUP BY file_id)

SELECT coalesce('stg_' || (CASE WHEN starts_with(s.file_name, 'regions.csv') THEN 'regions' WHEN starts_with(s.file_name, 'categories.csv') THEN 'categories' WHEN starts_with(s.file_name, 'suppliers.csv') THEN 'suppliers' WHEN starts_with(s.file_name, 'products.csv') THEN 'products' WHEN starts_with(s.file_name, 'customers.csv') THEN 'customers' WHEN starts_with(s.file_name, 'orders.csv') THEN 'orders' WHEN starts_with(s.file_name, 'order_items.csv') THEN 'order_items' END), 'none') AS table_name, CAST(s.modified_ts AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS files, CAST(sum(s.file_size) AS BIGINT) AS bytes,
       CAST(coalesce(sum(t.records), 0) AS BIGINT) AS records
FROM stage_files s LEFT JOIN tot t USING (file_id) GROUP BY 1, 2
