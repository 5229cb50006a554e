WITH t0 AS (SELECT max(modified_ts) AS t FROM stage_files),
cur AS (
  SELECT file_id, file_name, file_size, modified_ts, checksum FROM (
    SELECT s.*, row_number() OVER (PARTITION BY file_name ORDER BY modified_ts DESC, file_id DESC) AS rn
    FROM stage_files s WHERE modified_ts <= (SELECT t FROM t0)
  ) WHERE rn = 1
),
files_order_items AS (SELECT * FROM cur WHERE starts_with(file_name, 'order_items.csv')),
txt_order_items AS (SELECT r.file_id, r.line_no, r.item_id AS raw_item_id, r.order_id AS raw_order_id, r.product_id AS raw_product_id, r.quantity AS raw_quantity, r.unit_price AS raw_unit_price, r.total_price AS raw_total_price, CASE WHEN r.item_id IN ('', 'null', 'NULL') THEN NULL ELSE r.item_id END AS item_id, CASE WHEN r.order_id IN ('', 'null', 'NULL') THEN NULL ELSE r.order_id END AS order_id, CASE WHEN r.product_id IN ('', 'null', 'NULL') THEN NULL ELSE r.product_id END AS product_id, CASE WHEN r.quantity IN ('', 'null', 'NULL') THEN NULL ELSE r.quantity END AS quantity, CASE WHEN r.unit_price IN ('', 'null', 'NULL') THEN NULL ELSE r.unit_price END AS unit_price, CASE WHEN r.total_price IN ('', 'null', 'NULL') THEN NULL ELSE r.total_price END AS total_price FROM raw_order_items r JOIN files_order_items f USING (file_id)),
why_order_items AS (SELECT *, CASE WHEN item_id IS NULL THEN NULL WHEN NOT regexp_matches(item_id, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(item_id AS DECIMAL(38,0)) IS NULL OR try_cast(item_id AS DECIMAL(38,0)) < -9223372036854775808 OR try_cast(item_id AS DECIMAL(38,0)) > 9223372036854775807 THEN 'range' END AS w_item_id, CASE WHEN order_id IS NULL THEN NULL WHEN NOT regexp_matches(order_id, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(order_id AS DECIMAL(38,0)) IS NULL OR try_cast(order_id AS DECIMAL(38,0)) < -9223372036854775808 OR try_cast(order_id AS DECIMAL(38,0)) > 9223372036854775807 THEN 'range' END AS w_order_id, CASE WHEN product_id IS NULL THEN NULL WHEN NOT regexp_matches(product_id, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(product_id AS DECIMAL(38,0)) IS NULL OR try_cast(product_id AS DECIMAL(38,0)) < -9223372036854775808 OR try_cast(product_id AS DECIMAL(38,0)) > 9223372036854775807 THEN 'range' END AS w_product_id, CASE WHEN quantity IS NULL THEN NULL WHEN NOT regexp_matches(quantity, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(quantity AS DECIMAL(38,0)) IS NULL OR try_cast(quantity AS DECIMAL(38,0)) < -9223372036854775808 OR try_cast(quantity AS DECIMAL(38,0)) > 9223372036854775807 THEN 'range' END AS w_quantity, CASE WHEN unit_price IS NULL THEN NULL WHEN NOT regexp_matches(unit_price, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(unit_price AS DECIMAL(38,2)) IS NULL OR abs(try_cast(unit_price AS DECIMAL(38,2))) >= 10000000000 THEN 'range' END AS w_unit_price, CASE WHEN total_price IS NULL THEN NULL WHEN NOT regexp_matches(total_price, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(total_price AS DECIMAL(38,2)) IS NULL OR abs(try_cast(total_price AS DECIMAL(38,2))) >= 1000000000000 THEN 'range' END AS w_total_price FROM txt_order_items),
conv_order_items AS (SELECT file_id, line_no, CASE WHEN w_item_id IS NULL AND item_id IS NOT NULL THEN CAST(try_cast(item_id AS DECIMAL(38,0)) AS BIGINT) END AS item_id, CASE WHEN w_order_id IS NULL AND order_id IS NOT NULL THEN CAST(try_cast(order_id AS DECIMAL(38,0)) AS BIGINT) END AS order_id, CASE WHEN w_product_id IS NULL AND product_id IS NOT NULL THEN CAST(try_cast(product_id AS DECIMAL(38,0)) AS BIGINT) END AS product_id, CASE WHEN w_quantity IS NULL AND quantity IS NOT NULL THEN CAST(try_cast(quantity AS DECIMAL(38,0)) AS BIGINT) END AS quantity, CASE WHEN w_unit_price IS NULL AND unit_price IS NOT NULL THEN CAST(try_cast(unit_price AS DECIMAL(38,2)) AS DECIMAL(12,2)) END AS unit_price, CASE WHEN w_total_price IS NULL AND total_price IS NOT NULL THEN CAST(try_cast(total_price AS DECIMAL(38,2)) AS DECIMAL(14,2)) END AS total_price, (CASE WHEN w_item_id IS NOT NULL THEN 'item_id' WHEN w_order_id IS NOT NULL THEN 'order_id' WHEN w_product_id IS NOT NULL THEN 'product_id' WHEN w_quantity IS NOT NULL THEN 'quantity' WHEN w_unit_price IS NOT NULL THEN 'unit_price' WHEN w_total_price IS NOT NULL THEN 'total_price' END) IS NOT NULL AS bad, CASE WHEN w_item_id IS NOT NULL THEN 'item_id' WHEN w_order_id IS NOT NULL THEN 'order_id' WHEN w_product_id IS NOT NULL THEN 'product_id' WHEN w_quantity IS NOT NULL THEN 'quantity' WHEN w_unit_price IS NOT NULL THEN 'unit_price' WHEN w_total_price IS NOT NULL THEN 'total_price' END AS bad_column, CAST((CASE WHEN w_item_id IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_order_id IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_product_id IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_quantity IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_unit_price IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_total_price IS NOT NULL THEN 1 ELSE 0 END) AS INTEGER) AS bad_fields, rank() OVER (PARTITION BY file_id ORDER BY line_no) AS rn FROM why_order_items),
stg_order_items AS (
  SELECT c.item_id, c.order_id, c.product_id, c.quantity, c.unit_price, c.total_price, f.file_name AS stg_file_name, CAST(c.rn AS BIGINT) AS stg_row_number,
         f.modified_ts, f.file_id
  FROM conv_order_items c JOIN files_order_items f USING (file_id)
  WHERE NOT EXISTS (SELECT 1 FROM conv_order_items WHERE bad))

SELECT stg_file_name, stg_row_number, item_id, quantity, unit_price, total_price,
       CAST(quantity * unit_price AS DECIMAL(38,2)) AS expected,
       CAST(total_price - CAST(quantity * unit_price AS DECIMAL(38,2)) AS DECIMAL(38,2)) AS diff
FROM stg_order_items
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND total_price IS NOT NULL
  AND abs(total_price - CAST(quantity * unit_price AS DECIMAL(38,2))) > 0.02
