WITH recs AS (
SELECT file_id, 'regions' AS tbl, count(*) AS records FROM raw_regions GROUP BY file_id
  UNION ALL SELECT file_id, 'categories' AS tbl, count(*) AS records FROM raw_categories GROUP BY file_id
  UNION ALL SELECT file_id, 'suppliers' AS tbl, count(*) AS records FROM raw_suppliers GROUP BY file_id
  UNION ALL SELECT file_id, 'products' AS tbl, count(*) AS records FROM raw_products GROUP BY file_id
  UNION ALL SELECT file_id, 'customers' AS tbl, count(*) AS records FROM raw_customers GROUP BY file_id
  UNION ALL SELECT file_id, 'orders' AS tbl, count(*) AS records FROM raw_orders GROUP BY file_id
  UNION ALL SELECT file_id, 'order_items' AS tbl, count(*) AS records FROM raw_order_items GROUP BY file_id
),
ver AS (SELECT file_name, checksum, min(file_id) AS file_id FROM stage_files GROUP BY file_name, checksum)

SELECT l.table_name, l.file_name, l.checksum, l.run_start_ts, l.row_count,
       CAST(CASE WHEN v.file_id IS NOT NULL THEN coalesce(r.records, 0) END AS BIGINT) AS staged_records,
       coalesce(l.row_count = CASE WHEN v.file_id IS NOT NULL THEN coalesce(r.records, 0) END, false) AS matches
FROM load_ledger l
LEFT JOIN ver v ON v.file_name = l.file_name AND v.checksum = l.checksum
LEFT JOIN recs r ON r.file_id = v.file_id AND r.tbl = lower(regexp_replace(l.table_name, '^(?i)STG_', ''))
WHERE l.status = 'LOADED'
