WITH t0 AS (SELECT max(modified_ts) AS t FROM stage_files),
cur AS (
  SELECT file_id, file_name, file_size, modified_ts, checksum FROM (
    SELECT s.*, row_number() OVER (PARTITION BY file_name ORDER BY modified_ts DESC, file_id DESC) AS rn
    FROM stage_files s WHERE modified_ts <= (SELECT t FROM t0)
  ) WHERE rn = 1
),
files_orders AS (SELECT * FROM cur WHERE starts_with(file_name, 'orders.csv')),
txt_orders AS (SELECT r.file_id, r.line_no, r.order_id AS raw_order_id, r.customer_id AS raw_customer_id, r.order_date AS raw_order_date, r.status AS raw_status, r.channel AS raw_channel, r.total_amount AS raw_total_amount, r.shipping_cost AS raw_shipping_cost, CASE WHEN r.order_id IN ('', 'null', 'NULL') THEN NULL ELSE r.order_id END AS order_id, CASE WHEN r.customer_id IN ('', 'null', 'NULL') THEN NULL ELSE r.customer_id END AS customer_id, CASE WHEN r.order_date IN ('', 'null', 'NULL') THEN NULL ELSE r.order_date END AS order_date, CASE WHEN r.status IN ('', 'null', 'NULL') THEN NULL ELSE r.status END AS status, CASE WHEN r.channel IN ('', 'null', 'NULL') THEN NULL ELSE r.channel END AS channel, CASE WHEN r.total_amount IN ('', 'null', 'NULL') THEN NULL ELSE r.total_amount END AS total_amount, CASE WHEN r.shipping_cost IN ('', 'null', 'NULL') THEN NULL ELSE r.shipping_cost END AS shipping_cost FROM raw_orders r JOIN files_orders f USING (file_id)),
why_orders AS (SELECT *, CASE WHEN order_id IS NULL THEN NULL WHEN NOT regexp_matches(order_id, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(order_id AS DECIMAL(38,0)) IS NULL OR try_cast(order_id AS DECIMAL(38,0)) < -9223372036854775808 OR try_cast(order_id AS DECIMAL(38,0)) > 9223372036854775807 THEN 'range' END AS w_order_id, CASE WHEN customer_id IS NULL THEN NULL WHEN NOT regexp_matches(customer_id, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(customer_id AS DECIMAL(38,0)) IS NULL OR try_cast(customer_id AS DECIMAL(38,0)) < -9223372036854775808 OR try_cast(customer_id AS DECIMAL(38,0)) > 9223372036854775807 THEN 'range' END AS w_customer_id, CASE WHEN order_date IS NULL THEN NULL WHEN NOT regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') OR try_strptime(order_date, '%Y-%m-%d') IS NULL THEN 'date' END AS w_order_date, CASE WHEN status IS NOT NULL AND length(status) > 50 THEN 'length' END AS w_status, CASE WHEN channel IS NOT NULL AND length(channel) > 50 THEN 'length' END AS w_channel, CASE WHEN total_amount IS NULL THEN NULL WHEN NOT regexp_matches(total_amount, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(total_amount AS DECIMAL(38,2)) IS NULL OR abs(try_cast(total_amount AS DECIMAL(38,2))) >= 1000000000000 THEN 'range' END AS w_total_amount, CASE WHEN shipping_cost IS NULL THEN NULL WHEN NOT regexp_matches(shipping_cost, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(shipping_cost AS DECIMAL(38,2)) IS NULL OR abs(try_cast(shipping_cost AS DECIMAL(38,2))) >= 100000000 THEN 'range' END AS w_shipping_cost FROM txt_orders),
conv_orders AS (SELECT file_id, line_no, CASE WHEN w_order_id IS NULL AND order_id IS NOT NULL THEN CAST(try_cast(order_id AS DECIMAL(38,0)) AS BIGINT) END AS order_id, CASE WHEN w_customer_id IS NULL AND customer_id IS NOT NULL THEN CAST(try_cast(customer_id AS DECIMAL(38,0)) AS BIGINT) END AS customer_id, CASE WHEN w_order_date IS NULL AND order_date IS NOT NULL THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS order_date, CASE WHEN w_status IS NULL THEN status END AS status, CASE WHEN w_channel IS NULL THEN channel END AS channel, CASE WHEN w_total_amount IS NULL AND total_amount IS NOT NULL THEN CAST(try_cast(total_amount AS DECIMAL(38,2)) AS DECIMAL(14,2)) END AS total_amount, CASE WHEN w_shipping_cost IS NULL AND shipping_cost IS NOT NULL THEN CAST(try_cast(shipping_cost AS DECIMAL(38,2)) AS DECIMAL(10,2)) END AS shipping_cost, (CASE WHEN w_order_id IS NOT NULL THEN 'order_id' WHEN w_customer_id IS NOT NULL THEN 'customer_id' WHEN w_order_date IS NOT NULL THEN 'order_date' WHEN w_status IS NOT NULL THEN 'status' WHEN w_channel IS NOT NULL THEN 'channel' WHEN w_total_amount IS NOT NULL THEN 'total_amount' WHEN w_shipping_cost IS NOT NULL THEN 'shipping_cost' END) IS NOT NULL AS bad, CASE WHEN w_order_id IS NOT NULL THEN 'order_id' WHEN w_customer_id IS NOT NULL THEN 'customer_id' WHEN w_order_date IS NOT NULL THEN 'order_date' WHEN w_status IS NOT NULL THEN 'status' WHEN w_channel IS NOT NULL THEN 'channel' WHEN w_total_amount IS NOT NULL THEN 'total_amount' WHEN w_shipping_cost IS NOT NULL THEN 'shipping_cost' END AS bad_column, CAST((CASE WHEN w_order_id IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_customer_id IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_order_date IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_status IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_channel IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_total_amount IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_shipping_cost IS NOT NULL THEN 1 ELSE 0 END) AS INTEGER) AS bad_fields, rank() OVER (PARTITION BY file_id ORDER BY line_no) AS rn FROM why_orders),
stg_orders AS (
  SELECT c.order_id, c.customer_id, c.order_date, c.status, c.channel, c.total_amount, c.shipping_cost, f.file_name AS stg_file_name, CAST(c.rn AS BIGINT) AS stg_row_number,
         f.modified_ts, f.file_id
  FROM conv_orders c JOIN files_orders f USING (file_id)
  WHERE NOT EXISTS (SELECT 1 FROM conv_orders WHERE bad)),
files_order_items AS (SELECT * FROM cur WHERE starts_with(file_name, 'order_items.csv')),
txt_order_items AS (SELECT r.file_id, r.line_no, r.item_id AS raw_item_id, r.order_id AS raw_order_id, r.product_id AS raw_product_id, r.quantity AS raw_quantity, r.unit_price AS raw_unit_price, r.total_price AS raw_total_price, CASE WHEN r.item_id IN ('', 'null', 'NULL') THEN NULL ELSE r.item_id END AS item_id, CASE WHEN r.order_id IN ('', 'null', 'NULL') THEN NULL ELSE r.order_id END AS order_id, CASE WHEN r.product_id IN ('', 'null', 'NULL') THEN NULL ELSE r.product_id END AS product_id, CASE WHEN r.quantity IN ('', 'null', 'NULL') THEN NULL ELSE r.quantity END AS quantity, CASE WHEN r.unit_price IN ('', 'null', 'NULL') THEN NULL ELSE r.unit_price END AS unit_price, CASE WHEN r.total_price IN ('', 'null', 'NULL') THEN NULL ELSE r.total_price END AS total_price FROM raw_order_items r JOIN files_order_items f USING (file_id)),
why_order_items AS (SELECT *, CASE WHEN item_id IS NULL THEN NULL WHEN NOT regexp_matches(item_id, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(item_id AS DECIMAL(38,0)) IS NULL OR try_cast(item_id AS DECIMAL(38,0)) < -9223372036854775808 OR try_cast(item_id AS DECIMAL(38,0)) > 9223372036854775807 THEN 'range' END AS w_item_id, CASE WHEN order_id IS NULL THEN NULL WHEN NOT regexp_matches(order_id, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(order_id AS DECIMAL(38,0)) IS NULL OR try_cast(order_id AS DECIMAL(38,0)) < -9223372036854775808 OR try_cast(order_id AS DECIMAL(38,0)) > 9223372036854775807 THEN 'range' END AS w_order_id, CASE WHEN product_id IS NULL THEN NULL WHEN NOT regexp_matches(product_id, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(product_id AS DECIMAL(38,0)) IS NULL OR try_cast(product_id AS DECIMAL(38,0)) < -9223372036854775808 OR try_cast(product_id AS DECIMAL(38,0)) > 9223372036854775807 THEN 'range' END AS w_product_id, CASE WHEN quantity IS NULL THEN NULL WHEN NOT regexp_matches(quantity, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(quantity AS DECIMAL(38,0)) IS NULL OR try_cast(quantity AS DECIMAL(38,0)) < -9223372036854775808 OR try_cast(quantity AS DECIMAL(38,0)) > 9223372036854775807 THEN 'range' END AS w_quantity, CASE WHEN unit_price IS NULL THEN NULL WHEN NOT regexp_matches(unit_price, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(unit_price AS DECIMAL(38,2)) IS NULL OR abs(try_cast(unit_price AS DECIMAL(38,2))) >= 10000000000 THEN 'range' END AS w_unit_price, CASE WHEN total_price IS NULL THEN NULL WHEN NOT regexp_matches(total_price, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(total_price AS DECIMAL(38,2)) IS NULL OR abs(try_cast(total_price AS DECIMAL(38,2))) >= 1000000000000 THEN 'range' END AS w_total_price FROM txt_order_items),
conv_order_items AS (SELECT file_id, line_no, CASE WHEN w_item_id IS NULL AND item_id IS NOT NULL THEN CAST(try_cast(item_id AS DECIMAL(38,0)) AS BIGINT) END AS item_id, CASE WHEN w_order_id IS NULL AND order_id IS NOT NULL THEN CAST(try_cast(order_id AS DECIMAL(38,0)) AS BIGINT) END AS order_id, CASE WHEN w_product_id IS NULL AND product_id IS NOT NULL THEN CAST(try_cast(product_id AS DECIMAL(38,0)) AS BIGINT) END AS product_id, CASE WHEN w_quantity IS NULL AND quantity IS NOT NULL THEN CAST(try_cast(quantity AS DECIMAL(38,0)) AS BIGINT) END AS quantity, CASE WHEN w_unit_price IS NULL AND unit_price IS NOT NULL THEN CAST(try_cast(unit_price AS DECIMAL(38,2)) AS DECIMAL(12,2)) END AS unit_price, CASE WHEN w_total_price IS NULL AND total_price IS NOT NULL THEN CAST(try_cast(total_price AS DECIMAL(38,2)) AS DECIMAL(14,2)) END AS total_price, (CASE WHEN w_item_id IS NOT NULL THEN 'item_id' WHEN w_order_id IS NOT NULL THEN 'order_id' WHEN w_product_id IS NOT NULL THEN 'product_id' WHEN w_quantity IS NOT NULL THEN 'quantity' WHEN w_unit_price IS NOT NULL THEN 'unit_price' WHEN w_total_price IS NOT NULL THEN 'total_price' END) IS NOT NULL AS bad, CASE WHEN w_item_id IS NOT NULL THEN 'item_id' WHEN w_order_id IS NOT NULL THEN 'order_id' WHEN w_product_id IS NOT NULL THEN 'product_id' WHEN w_quantity IS NOT NULL THEN 'quantity' WHEN w_unit_price IS NOT NULL THEN 'unit_price' WHEN w_total_price IS NOT NULL THEN 'total_price' END AS bad_column, CAST((CASE WHEN w_item_id IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_order_id IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_product_id IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_quantity IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_unit_price IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_total_price IS NOT NULL THEN 1 ELSE 0 END) AS INTEGER) AS bad_fields, rank() OVER (PARTITION BY file_id ORDER BY line_no) AS rn FROM why_order_items),
stg_order_items AS (
  SELECT c.item_id, c.order_id, c.product_id, c.quantity, c.unit_price, c.total_price, f.file_name AS stg_file_name, CAST(c.rn AS BIGINT) AS stg_row_number,
         f.modified_ts, f.file_id
  FROM conv_order_items c JOIN files_order_items f USING (file_id)
  WHERE NOT EXISTS (SELECT 1 FROM conv_order_items WHERE bad)),
lt_orders AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id
    ORDER BY modified_ts DESC, file_id DESC, stg_row_number DESC) AS k FROM stg_orders WHERE order_id IS NOT NULL) WHERE k = 1),
lt_order_items AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item_id
    ORDER BY modified_ts DESC, file_id DESC, stg_row_number DESC) AS k FROM stg_order_items WHERE item_id IS NOT NULL) WHERE k = 1)

, lines AS (SELECT order_id, count(*) AS n, sum(total_price) AS s FROM lt_order_items WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT o.order_id, o.total_amount, CAST(coalesce(l.s, 0) + coalesce(o.shipping_cost, 0) AS DECIMAL(38,2)) AS expected,
       CAST(coalesce(l.n, 0) AS BIGINT) AS lines
FROM lt_orders o LEFT JOIN lines l USING (order_id)
WHERE o.total_amount IS NOT NULL AND abs(o.total_amount - (coalesce(l.s, 0) + coalesce(o.shipping_cost, 0))) > 0.03
