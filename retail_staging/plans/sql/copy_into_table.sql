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
),
pend_orders AS (SELECT * FROM pend WHERE tbl = 'orders'),
txt_orders AS (SELECT r.file_id, r.line_no, r.order_id AS raw_order_id, r.customer_id AS raw_customer_id, r.order_date AS raw_order_date, r.status AS raw_status, r.channel AS raw_channel, r.total_amount AS raw_total_amount, r.shipping_cost AS raw_shipping_cost, CASE WHEN r.order_id IN ('', 'null', 'NULL') THEN NULL ELSE r.order_id END AS order_id, CASE WHEN r.customer_id IN ('', 'null', 'NULL') THEN NULL ELSE r.customer_id END AS customer_id, CASE WHEN r.order_date IN ('', 'null', 'NULL') THEN NULL ELSE r.order_date END AS order_date, CASE WHEN r.status IN ('', 'null', 'NULL') THEN NULL ELSE r.status END AS status, CASE WHEN r.channel IN ('', 'null', 'NULL') THEN NULL ELSE r.channel END AS channel, CASE WHEN r.total_amount IN ('', 'null', 'NULL') THEN NULL ELSE r.total_amount END AS total_amount, CASE WHEN r.shipping_cost IN ('', 'null', 'NULL') THEN NULL ELSE r.shipping_cost END AS shipping_cost FROM raw_orders r JOIN pend_orders f USING (file_id)),
why_orders AS (SELECT *, CASE WHEN order_id IS NULL THEN NULL WHEN NOT regexp_matches(order_id, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(order_id AS DECIMAL(38,0)) IS NULL OR try_cast(order_id AS DECIMAL(38,0)) < -9223372036854775808 OR try_cast(order_id AS DECIMAL(38,0)) > 9223372036854775807 THEN 'range' END AS w_order_id, CASE WHEN customer_id IS NULL THEN NULL WHEN NOT regexp_matches(customer_id, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(customer_id AS DECIMAL(38,0)) IS NULL OR try_cast(customer_id AS DECIMAL(38,0)) < -9223372036854775808 OR try_cast(customer_id AS DECIMAL(38,0)) > 9223372036854775807 THEN 'range' END AS w_customer_id, CASE WHEN order_date IS NULL THEN NULL WHEN NOT regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') OR try_strptime(order_date, '%Y-%m-%d') IS NULL THEN 'date' END AS w_order_date, CASE WHEN status IS NOT NULL AND length(status) > 50 THEN 'length' END AS w_status, CASE WHEN channel IS NOT NULL AND length(channel) > 50 THEN 'length' END AS w_channel, CASE WHEN total_amount IS NULL THEN NULL WHEN NOT regexp_matches(total_amount, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(total_amount AS DECIMAL(38,2)) IS NULL OR abs(try_cast(total_amount AS DECIMAL(38,2))) >= 1000000000000 THEN 'range' END AS w_total_amount, CASE WHEN shipping_cost IS NULL THEN NULL WHEN NOT regexp_matches(shipping_cost, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(shipping_cost AS DECIMAL(38,2)) IS NULL OR abs(try_cast(shipping_cost AS DECIMAL(38,2))) >= 100000000 THEN 'range' END AS w_shipping_cost FROM txt_orders),
conv_orders AS (SELECT file_id, line_no, CASE WHEN w_order_id IS NULL AND order_id IS NOT NULL THEN CAST(try_cast(order_id AS DECIMAL(38,0)) AS BIGINT) END AS order_id, CASE WHEN w_customer_id IS NULL AND customer_id IS NOT NULL THEN CAST(try_cast(customer_id AS DECIMAL(38,0)) AS BIGINT) END AS customer_id, CASE WHEN w_order_date IS NULL AND order_date IS NOT NULL THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS order_date, CASE WHEN w_status IS NULL THEN status END AS status, CASE WHEN w_channel IS NULL THEN channel END AS channel, CASE WHEN w_total_amount IS NULL AND total_amount IS NOT NULL THEN CAST(try_cast(total_amount AS DECIMAL(38,2)) AS DECIMAL(14,2)) END AS total_amount, CASE WHEN w_shipping_cost IS NULL AND shipping_cost IS NOT NULL THEN CAST(try_cast(shipping_cost AS DECIMAL(38,2)) AS DECIMAL(10,2)) END AS shipping_cost, (CASE WHEN w_order_id IS NOT NULL THEN 'order_id' WHEN w_customer_id IS NOT NULL THEN 'customer_id' WHEN w_order_date IS NOT NULL THEN 'order_date' WHEN w_status IS NOT NULL THEN 'status' WHEN w_channel IS NOT NULL THEN 'channel' WHEN w_total_amount IS NOT NULL THEN 'total_amount' WHEN w_shipping_cost IS NOT NULL THEN 'shipping_cost' END) IS NOT NULL AS bad, CASE WHEN w_order_id IS NOT NULL THEN 'order_id' WHEN w_customer_id IS NOT NULL THEN 'customer_id' WHEN w_order_date IS NOT NULL THEN 'order_date' WHEN w_status IS NOT NULL THEN 'status' WHEN w_channel IS NOT NULL THEN 'channel' WHEN w_total_amount IS NOT NULL THEN 'total_amount' WHEN w_shipping_cost IS NOT NULL THEN 'shipping_cost' END AS bad_column, CAST((CASE WHEN w_order_id IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_customer_id IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_order_date IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_status IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_channel IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_total_amount IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_shipping_cost IS NOT NULL THEN 1 ELSE 0 END) AS INTEGER) AS bad_fields, rank() OVER (PARTITION BY file_id ORDER BY line_no) AS rn FROM why_orders),
perfile_orders AS (
  SELECT p.file_name, p.checksum, p.file_id, CAST(count(c.file_id) AS BIGINT) AS rows_parsed,
         CAST(min(CASE WHEN c.bad THEN c.rn END) AS BIGINT) AS first_error_row, bool_or(coalesce(c.bad, false)) AS bad
  FROM pend_orders p LEFT JOIN conv_orders c USING (file_id) GROUP BY 1, 2, 3)

SELECT file_name, checksum,
  CASE WHEN (SELECT bool_or(bad) FROM perfile_orders) THEN 'LOAD_FAILED' ELSE 'LOADED' END AS status,
  rows_parsed,
  CAST(CASE WHEN (SELECT bool_or(bad) FROM perfile_orders) THEN 0 ELSE rows_parsed END AS BIGINT) AS rows_loaded,
  first_error_row
FROM perfile_orders
