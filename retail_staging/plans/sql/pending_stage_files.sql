WITH t0 AS (SELECT max(modified_ts) AS t FROM stage_files),
cur AS (
  SELECT file_id, file_name, file_size, modified_ts, checksum FROM (
    SELECT s.*, row_number() OVER (PARTITION BY file_name ORDER BY modified_ts DESC, file_id DESC) AS rn
    FROM stage_files s WHERE modified_ts <= (SELECT t FROM t0)
  ) WHERE rn = 1
),
st AS (SELECT upper(table_name) AS tn, file_name, checksum,
       bool_or(status = 'LOADED') AS loaded, bool_or(status = 'LOAD_FAILED') AS failed
       FROM load_ledger GROUP BY 1, 2, 3),
pend AS (
  SELECT c.*, CASE WHEN starts_with(c.file_name, 'regions.csv') THEN 'regions' WHEN starts_with(c.file_name, 'categories.csv') THEN 'categories' WHEN starts_with(c.file_name, 'suppliers.csv') THEN 'suppliers' WHEN starts_with(c.file_name, 'products.csv') THEN 'products' WHEN starts_with(c.file_name, 'customers.csv') THEN 'customers' WHEN starts_with(c.file_name, 'orders.csv') THEN 'orders' WHEN starts_with(c.file_name, 'order_items.csv') THEN 'order_items' END AS tbl FROM cur c
  WHERE (CASE WHEN starts_with(c.file_name, 'regions.csv') THEN 'regions' WHEN starts_with(c.file_name, 'categories.csv') THEN 'categories' WHEN starts_with(c.file_name, 'suppliers.csv') THEN 'suppliers' WHEN starts_with(c.file_name, 'products.csv') THEN 'products' WHEN starts_with(c.file_name, 'customers.csv') THEN 'customers' WHEN starts_with(c.file_name, 'orders.csv') THEN 'orders' WHEN starts_with(c.file_name, 'order_items.csv') THEN 'order_items' END) IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM st WHERE st.loaded AND st.tn = 'STG_' || upper(CASE WHEN starts_with(c.file_name, 'regions.csv') THEN 'regions' WHEN starts_with(c.file_name, 'categories.csv') THEN 'categories' WHEN starts_with(c.file_name, 'suppliers.csv') THEN 'suppliers' WHEN starts_with(c.file_name, 'products.csv') THEN 'products' WHEN starts_with(c.file_name, 'customers.csv') THEN 'customers' WHEN starts_with(c.file_name, 'orders.csv') THEN 'orders' WHEN starts_with(c.file_name, 'order_items.csv') THEN 'order_items' END)
                    AND st.file_name = c.file_name AND st.checksum = c.checksum)
)

SELECT 'stg_' || p.tbl AS table_name, p.file_name, p.file_id, p.checksum, p.modified_ts,
  CASE WHEN EXISTS (SELECT 1 FROM st WHERE st.failed AND st.tn = 'STG_' || upper(p.tbl) AND st.file_name = p.file_name AND st.checksum = p.checksum) THEN 'retry'
       WHEN EXISTS (SELECT 1 FROM st WHERE st.loaded AND st.tn = 'STG_' || upper(p.tbl) AND st.file_name = p.file_name) THEN 'changed'
       ELSE 'new' END AS reason
FROM pend p
