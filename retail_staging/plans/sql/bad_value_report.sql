WITH v_regions AS (SELECT * FROM stage_files WHERE starts_with(file_name, 'regions.csv')),
txt_regions AS (SELECT r.file_id, r.line_no, r.region_id AS raw_region_id, r.region_name AS raw_region_name, r.region_code AS raw_region_code, CASE WHEN r.region_id IN ('', 'null', 'NULL') THEN NULL ELSE r.region_id END AS region_id, CASE WHEN r.region_name IN ('', 'null', 'NULL') THEN NULL ELSE r.region_name END AS region_name, CASE WHEN r.region_code IN ('', 'null', 'NULL') THEN NULL ELSE r.region_code END AS region_code FROM raw_regions r JOIN v_regions f USING (file_id)),
why_regions AS (SELECT *, CASE WHEN region_id IS NULL THEN NULL WHEN NOT regexp_matches(region_id, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(region_id AS DECIMAL(38,0)) IS NULL OR try_cast(region_id AS DECIMAL(38,0)) < -9223372036854775808 OR try_cast(region_id AS DECIMAL(38,0)) > 9223372036854775807 THEN 'range' END AS w_region_id, CASE WHEN region_name IS NOT NULL AND length(region_name) > 100 THEN 'length' END AS w_region_name, CASE WHEN region_code IS NOT NULL AND length(region_code) > 10 THEN 'length' END AS w_region_code FROM txt_regions),
rk_regions AS (SELECT *, rank() OVER (PARTITION BY file_id ORDER BY line_no) AS rn FROM why_regions),
v_categories AS (SELECT * FROM stage_files WHERE starts_with(file_name, 'categories.csv')),
txt_categories AS (SELECT r.file_id, r.line_no, r.category_id AS raw_category_id, r.category_name AS raw_category_name, r.category_description AS raw_category_description, CASE WHEN r.category_id IN ('', 'null', 'NULL') THEN NULL ELSE r.category_id END AS category_id, CASE WHEN r.category_name IN ('', 'null', 'NULL') THEN NULL ELSE r.category_name END AS category_name, CASE WHEN r.category_description IN ('', 'null', 'NULL') THEN NULL ELSE r.category_description END AS category_description FROM raw_categories r JOIN v_categories f USING (file_id)),
why_categories AS (SELECT *, CASE WHEN category_id IS NULL THEN NULL WHEN NOT regexp_matches(category_id, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(category_id AS DECIMAL(38,0)) IS NULL OR try_cast(category_id AS DECIMAL(38,0)) < -9223372036854775808 OR try_cast(category_id AS DECIMAL(38,0)) > 9223372036854775807 THEN 'range' END AS w_category_id, CASE WHEN category_name IS NOT NULL AND length(category_name) > 100 THEN 'length' END AS w_category_name, CASE WHEN category_description IS NOT NULL AND length(category_description) > 1000 THEN 'length' END AS w_category_description FROM txt_categories),
rk_categories AS (SELECT *, rank() OVER (PARTITION BY file_id ORDER BY line_no) AS rn FROM why_categories),
v_suppliers AS (SELECT * FROM stage_files WHERE starts_with(file_name, 'suppliers.csv')),
txt_suppliers AS (SELECT r.file_id, r.line_no, r.supplier_id AS raw_supplier_id, r.supplier_name AS raw_supplier_name, r.contact_email AS raw_contact_email, r.phone AS raw_phone, CASE WHEN r.supplier_id IN ('', 'null', 'NULL') THEN NULL ELSE r.supplier_id END AS supplier_id, CASE WHEN r.supplier_name IN ('', 'null', 'NULL') THEN NULL ELSE r.supplier_name END AS supplier_name, CASE WHEN r.contact_email IN ('', 'null', 'NULL') THEN NULL ELSE r.contact_email END AS contact_email, CASE WHEN r.phone IN ('', 'null', 'NULL') THEN NULL ELSE r.phone END AS phone FROM raw_suppliers r JOIN v_suppliers f USING (file_id)),
why_suppliers AS (SELECT *, CASE WHEN supplier_id IS NULL THEN NULL WHEN NOT regexp_matches(supplier_id, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(supplier_id AS DECIMAL(38,0)) IS NULL OR try_cast(supplier_id AS DECIMAL(38,0)) < -9223372036854775808 OR try_cast(supplier_id AS DECIMAL(38,0)) > 9223372036854775807 THEN 'range' END AS w_supplier_id, CASE WHEN supplier_name IS NOT NULL AND length(supplier_name) > 200 THEN 'length' END AS w_supplier_name, CASE WHEN contact_email IS NOT NULL AND length(contact_email) > 200 THEN 'length' END AS w_contact_email, CASE WHEN phone IS NOT NULL AND length(phone) > 50 THEN 'length' END AS w_phone FROM txt_suppliers),
rk_suppliers AS (SELECT *, rank() OVER (PARTITION BY file_id ORDER BY line_no) AS rn FROM why_suppliers),
v_products AS (SELECT * FROM stage_files WHERE starts_with(file_name, 'products.csv')),
txt_products AS (SELECT r.file_id, r.line_no, r.product_id AS raw_product_id, r.product_name AS raw_product_name, r.category_id AS raw_category_id, r.supplier_id AS raw_supplier_id, r.price AS raw_price, r.cost AS raw_cost, r.stock_quantity AS raw_stock_quantity, r.created_date AS raw_created_date, CASE WHEN r.product_id IN ('', 'null', 'NULL') THEN NULL ELSE r.product_id END AS product_id, CASE WHEN r.product_name IN ('', 'null', 'NULL') THEN NULL ELSE r.product_name END AS product_name, CASE WHEN r.category_id IN ('', 'null', 'NULL') THEN NULL ELSE r.category_id END AS category_id, CASE WHEN r.supplier_id IN ('', 'null', 'NULL') THEN NULL ELSE r.supplier_id END AS supplier_id, CASE WHEN r.price IN ('', 'null', 'NULL') THEN NULL ELSE r.price END AS price, CASE WHEN r.cost IN ('', 'null', 'NULL') THEN NULL ELSE r.cost END AS cost, CASE WHEN r.stock_quantity IN ('', 'null', 'NULL') THEN NULL ELSE r.stock_quantity END AS stock_quantity, CASE WHEN r.created_date IN ('', 'null', 'NULL') THEN NULL ELSE r.created_date END AS created_date FROM raw_products r JOIN v_products f USING (file_id)),
why_products AS (SELECT *, CASE WHEN product_id IS NULL THEN NULL WHEN NOT regexp_matches(product_id, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(product_id AS DECIMAL(38,0)) IS NULL OR try_cast(product_id AS DECIMAL(38,0)) < -9223372036854775808 OR try_cast(product_id AS DECIMAL(38,0)) > 9223372036854775807 THEN 'range' END AS w_product_id, CASE WHEN product_name IS NOT NULL AND length(product_name) > 200 THEN 'length' END AS w_product_name, CASE WHEN category_id IS NULL THEN NULL WHEN NOT regexp_matches(category_id, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(category_id AS DECIMAL(38,0)) IS NULL OR try_cast(category_id AS DECIMAL(38,0)) < -9223372036854775808 OR try_cast(category_id AS DECIMAL(38,0)) > 9223372036854775807 THEN 'range' END AS w_category_id, CASE WHEN supplier_id IS NULL THEN NULL WHEN NOT regexp_matches(supplier_id, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(supplier_id AS DECIMAL(38,0)) IS NULL OR try_cast(supplier_id AS DECIMAL(38,0)) < -9223372036854775808 OR try_cast(supplier_id AS DECIMAL(38,0)) > 9223372036854775807 THEN 'range' END AS w_supplier_id, CASE WHEN price IS NULL THEN NULL WHEN NOT regexp_matches(price, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(price AS DECIMAL(38,2)) IS NULL OR abs(try_cast(price AS DECIMAL(38,2))) >= 10000000000 THEN 'range' END AS w_price, CASE WHEN cost IS NULL THEN NULL WHEN NOT regexp_matches(cost, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(cost AS DECIMAL(38,2)) IS NULL OR abs(try_cast(cost AS DECIMAL(38,2))) >= 10000000000 THEN 'range' END AS w_cost, CASE WHEN stock_quantity IS NULL THEN NULL WHEN NOT regexp_matches(stock_quantity, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(stock_quantity AS DECIMAL(38,0)) IS NULL OR try_cast(stock_quantity AS DECIMAL(38,0)) < -9223372036854775808 OR try_cast(stock_quantity AS DECIMAL(38,0)) > 9223372036854775807 THEN 'range' END AS w_stock_quantity, CASE WHEN created_date IS NULL THEN NULL WHEN NOT regexp_matches(created_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') OR try_strptime(created_date, '%Y-%m-%d') IS NULL THEN 'date' END AS w_created_date FROM txt_products),
rk_products AS (SELECT *, rank() OVER (PARTITION BY file_id ORDER BY line_no) AS rn FROM why_products),
v_customers AS (SELECT * FROM stage_files WHERE starts_with(file_name, 'customers.csv')),
txt_customers AS (SELECT r.file_id, r.line_no, r.customer_id AS raw_customer_id, r.first_name AS raw_first_name, r.last_name AS raw_last_name, r.email AS raw_email, r.phone AS raw_phone, r.birth_date AS raw_birth_date, r.gender AS raw_gender, r.city AS raw_city, r.state AS raw_state, r.region_id AS raw_region_id, r.registration_date AS raw_registration_date, r.customer_segment AS raw_customer_segment, CASE WHEN r.customer_id IN ('', 'null', 'NULL') THEN NULL ELSE r.customer_id END AS customer_id, CASE WHEN r.first_name IN ('', 'null', 'NULL') THEN NULL ELSE r.first_name END AS first_name, CASE WHEN r.last_name IN ('', 'null', 'NULL') THEN NULL ELSE r.last_name END AS last_name, CASE WHEN r.email IN ('', 'null', 'NULL') THEN NULL ELSE r.email END AS email, CASE WHEN r.phone IN ('', 'null', 'NULL') THEN NULL ELSE r.phone END AS phone, CASE WHEN r.birth_date IN ('', 'null', 'NULL') THEN NULL ELSE r.birth_date END AS birth_date, CASE WHEN r.gender IN ('', 'null', 'NULL') THEN NULL ELSE r.gender END AS gender, CASE WHEN r.city IN ('', 'null', 'NULL') THEN NULL ELSE r.city END AS city, CASE WHEN r.state IN ('', 'null', 'NULL') THEN NULL ELSE r.state END AS state, CASE WHEN r.region_id IN ('', 'null', 'NULL') THEN NULL ELSE r.region_id END AS region_id, CASE WHEN r.registration_date IN ('', 'null', 'NULL') THEN NULL ELSE r.registration_date END AS registration_date, CASE WHEN r.customer_segment IN ('', 'null', 'NULL') THEN NULL ELSE r.customer_segment END AS customer_segment FROM raw_customers r JOIN v_customers f USING (file_id)),
why_customers AS (SELECT *, CASE WHEN customer_id IS NULL THEN NULL WHEN NOT regexp_matches(customer_id, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(customer_id AS DECIMAL(38,0)) IS NULL OR try_cast(customer_id AS DECIMAL(38,0)) < -9223372036854775808 OR try_cast(customer_id AS DECIMAL(38,0)) > 9223372036854775807 THEN 'range' END AS w_customer_id, CASE WHEN first_name IS NOT NULL AND length(first_name) > 100 THEN 'length' END AS w_first_name, CASE WHEN last_name IS NOT NULL AND length(last_name) > 100 THEN 'length' END AS w_last_name, CASE WHEN email IS NOT NULL AND length(email) > 200 THEN 'length' END AS w_email, CASE WHEN phone IS NOT NULL AND length(phone) > 50 THEN 'length' END AS w_phone, CASE WHEN birth_date IS NULL THEN NULL WHEN NOT regexp_matches(birth_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') OR try_strptime(birth_date, '%Y-%m-%d') IS NULL THEN 'date' END AS w_birth_date, CASE WHEN gender IS NOT NULL AND length(gender) > 1 THEN 'length' END AS w_gender, CASE WHEN city IS NOT NULL AND length(city) > 150 THEN 'length' END AS w_city, CASE WHEN state IS NOT NULL AND length(state) > 2 THEN 'length' END AS w_state, CASE WHEN region_id IS NULL THEN NULL WHEN NOT regexp_matches(region_id, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(region_id AS DECIMAL(38,0)) IS NULL OR try_cast(region_id AS DECIMAL(38,0)) < -9223372036854775808 OR try_cast(region_id AS DECIMAL(38,0)) > 9223372036854775807 THEN 'range' END AS w_region_id, CASE WHEN registration_date IS NULL THEN NULL WHEN NOT regexp_matches(registration_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') OR try_strptime(registration_date, '%Y-%m-%d') IS NULL THEN 'date' END AS w_registration_date, CASE WHEN customer_segment IS NOT NULL AND length(customer_segment) > 50 THEN 'length' END AS w_customer_segment FROM txt_customers),
rk_customers AS (SELECT *, rank() OVER (PARTITION BY file_id ORDER BY line_no) AS rn FROM why_customers),
v_orders AS (SELECT * FROM stage_files WHERE starts_with(file_name, 'orders.csv')),
txt_orders AS (SELECT r.file_id, r.line_no, r.order_id AS raw_order_id, r.customer_id AS raw_customer_id, r.order_date AS raw_order_date, r.status AS raw_status, r.channel AS raw_channel, r.total_amount AS raw_total_amount, r.shipping_cost AS raw_shipping_cost, CASE WHEN r.order_id IN ('', 'null', 'NULL') THEN NULL ELSE r.order_id END AS order_id, CASE WHEN r.customer_id IN ('', 'null', 'NULL') THEN NULL ELSE r.customer_id END AS customer_id, CASE WHEN r.order_date IN ('', 'null', 'NULL') THEN NULL ELSE r.order_date END AS order_date, CASE WHEN r.status IN ('', 'null', 'NULL') THEN NULL ELSE r.status END AS status, CASE WHEN r.channel IN ('', 'null', 'NULL') THEN NULL ELSE r.channel END AS channel, CASE WHEN r.total_amount IN ('', 'null', 'NULL') THEN NULL ELSE r.total_amount END AS total_amount, CASE WHEN r.shipping_cost IN ('', 'null', 'NULL') THEN NULL ELSE r.shipping_cost END AS shipping_cost FROM raw_orders r JOIN v_orders f USING (file_id)),
why_orders AS (SELECT *, CASE WHEN order_id IS NULL THEN NULL WHEN NOT regexp_matches(order_id, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(order_id AS DECIMAL(38,0)) IS NULL OR try_cast(order_id AS DECIMAL(38,0)) < -9223372036854775808 OR try_cast(order_id AS DECIMAL(38,0)) > 9223372036854775807 THEN 'range' END AS w_order_id, CASE WHEN customer_id IS NULL THEN NULL WHEN NOT regexp_matches(customer_id, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(customer_id AS DECIMAL(38,0)) IS NULL OR try_cast(customer_id AS DECIMAL(38,0)) < -9223372036854775808 OR try_cast(customer_id AS DECIMAL(38,0)) > 9223372036854775807 THEN 'range' END AS w_customer_id, CASE WHEN order_date IS NULL THEN NULL WHEN NOT regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') OR try_strptime(order_date, '%Y-%m-%d') IS NULL THEN 'date' END AS w_order_date, CASE WHEN status IS NOT NULL AND length(status) > 50 THEN 'length' END AS w_status, CASE WHEN channel IS NOT NULL AND length(channel) > 50 THEN 'length' END AS w_channel, CASE WHEN total_amount IS NULL THEN NULL WHEN NOT regexp_matches(total_amount, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(total_amount AS DECIMAL(38,2)) IS NULL OR abs(try_cast(total_amount AS DECIMAL(38,2))) >= 1000000000000 THEN 'range' END AS w_total_amount, CASE WHEN shipping_cost IS NULL THEN NULL WHEN NOT regexp_matches(shipping_cost, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(shipping_cost AS DECIMAL(38,2)) IS NULL OR abs(try_cast(shipping_cost AS DECIMAL(38,2))) >= 100000000 THEN 'range' END AS w_shipping_cost FROM txt_orders),
rk_orders AS (SELECT *, rank() OVER (PARTITION BY file_id ORDER BY line_no) AS rn FROM why_orders),
v_order_items AS (SELECT * FROM stage_files WHERE starts_with(file_name, 'order_items.csv')),
txt_order_items AS (SELECT r.file_id, r.line_no, r.item_id AS raw_item_id, r.order_id AS raw_order_id, r.product_id AS raw_product_id, r.quantity AS raw_quantity, r.unit_price AS raw_unit_price, r.total_price AS raw_total_price, CASE WHEN r.item_id IN ('', 'null', 'NULL') THEN NULL ELSE r.item_id END AS item_id, CASE WHEN r.order_id IN ('', 'null', 'NULL') THEN NULL ELSE r.order_id END AS order_id, CASE WHEN r.product_id IN ('', 'null', 'NULL') THEN NULL ELSE r.product_id END AS product_id, CASE WHEN r.quantity IN ('', 'null', 'NULL') THEN NULL ELSE r.quantity END AS quantity, CASE WHEN r.unit_price IN ('', 'null', 'NULL') THEN NULL ELSE r.unit_price END AS unit_price, CASE WHEN r.total_price IN ('', 'null', 'NULL') THEN NULL ELSE r.total_price END AS total_price FROM raw_order_items r JOIN v_order_items f USING (file_id)),
why_order_items AS (SELECT *, CASE WHEN item_id IS NULL THEN NULL WHEN NOT regexp_matches(item_id, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(item_id AS DECIMAL(38,0)) IS NULL OR try_cast(item_id AS DECIMAL(38,0)) < -9223372036854775808 OR try_cast(item_id AS DECIMAL(38,0)) > 9223372036854775807 THEN 'range' END AS w_item_id, CASE WHEN order_id IS NULL THEN NULL WHEN NOT regexp_matches(order_id, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(order_id AS DECIMAL(38,0)) IS NULL OR try_cast(order_id AS DECIMAL(38,0)) < -9223372036854775808 OR try_cast(order_id AS DECIMAL(38,0)) > 9223372036854775807 THEN 'range' END AS w_order_id, CASE WHEN product_id IS NULL THEN NULL WHEN NOT regexp_matches(product_id, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(product_id AS DECIMAL(38,0)) IS NULL OR try_cast(product_id AS DECIMAL(38,0)) < -9223372036854775808 OR try_cast(product_id AS DECIMAL(38,0)) > 9223372036854775807 THEN 'range' END AS w_product_id, CASE WHEN quantity IS NULL THEN NULL WHEN NOT regexp_matches(quantity, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(quantity AS DECIMAL(38,0)) IS NULL OR try_cast(quantity AS DECIMAL(38,0)) < -9223372036854775808 OR try_cast(quantity AS DECIMAL(38,0)) > 9223372036854775807 THEN 'range' END AS w_quantity, CASE WHEN unit_price IS NULL THEN NULL WHEN NOT regexp_matches(unit_price, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(unit_price AS DECIMAL(38,2)) IS NULL OR abs(try_cast(unit_price AS DECIMAL(38,2))) >= 10000000000 THEN 'range' END AS w_unit_price, CASE WHEN total_price IS NULL THEN NULL WHEN NOT regexp_matches(total_price, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(total_price AS DECIMAL(38,2)) IS NULL OR abs(try_cast(total_price AS DECIMAL(38,2))) >= 1000000000000 THEN 'range' END AS w_total_price FROM txt_order_items),
rk_order_items AS (SELECT *, rank() OVER (PARTITION BY file_id ORDER BY line_no) AS rn FROM why_order_items)
SELECT r.file_id, v.file_name, 'stg_regions' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'region_id' AS column_name, r.raw_region_id AS raw_value, r.w_region_id AS reason
FROM rk_regions r JOIN v_regions v USING (file_id) WHERE r.w_region_id IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_regions' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'region_name' AS column_name, r.raw_region_name AS raw_value, r.w_region_name AS reason
FROM rk_regions r JOIN v_regions v USING (file_id) WHERE r.w_region_name IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_regions' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'region_code' AS column_name, r.raw_region_code AS raw_value, r.w_region_code AS reason
FROM rk_regions r JOIN v_regions v USING (file_id) WHERE r.w_region_code IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_categories' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'category_id' AS column_name, r.raw_category_id AS raw_value, r.w_category_id AS reason
FROM rk_categories r JOIN v_categories v USING (file_id) WHERE r.w_category_id IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_categories' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'category_name' AS column_name, r.raw_category_name AS raw_value, r.w_category_name AS reason
FROM rk_categories r JOIN v_categories v USING (file_id) WHERE r.w_category_name IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_categories' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'category_description' AS column_name, r.raw_category_description AS raw_value, r.w_category_description AS reason
FROM rk_categories r JOIN v_categories v USING (file_id) WHERE r.w_category_description IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_suppliers' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'supplier_id' AS column_name, r.raw_supplier_id AS raw_value, r.w_supplier_id AS reason
FROM rk_suppliers r JOIN v_suppliers v USING (file_id) WHERE r.w_supplier_id IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_suppliers' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'supplier_name' AS column_name, r.raw_supplier_name AS raw_value, r.w_supplier_name AS reason
FROM rk_suppliers r JOIN v_suppliers v USING (file_id) WHERE r.w_supplier_name IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_suppliers' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'contact_email' AS column_name, r.raw_contact_email AS raw_value, r.w_contact_email AS reason
FROM rk_suppliers r JOIN v_suppliers v USING (file_id) WHERE r.w_contact_email IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_suppliers' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'phone' AS column_name, r.raw_phone AS raw_value, r.w_phone AS reason
FROM rk_suppliers r JOIN v_suppliers v USING (file_id) WHERE r.w_phone IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_products' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'product_id' AS column_name, r.raw_product_id AS raw_value, r.w_product_id AS reason
FROM rk_products r JOIN v_products v USING (file_id) WHERE r.w_product_id IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_products' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'product_name' AS column_name, r.raw_product_name AS raw_value, r.w_product_name AS reason
FROM rk_products r JOIN v_products v USING (file_id) WHERE r.w_product_name IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_products' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'category_id' AS column_name, r.raw_category_id AS raw_value, r.w_category_id AS reason
FROM rk_products r JOIN v_products v USING (file_id) WHERE r.w_category_id IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_products' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'supplier_id' AS column_name, r.raw_supplier_id AS raw_value, r.w_supplier_id AS reason
FROM rk_products r JOIN v_products v USING (file_id) WHERE r.w_supplier_id IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_products' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'price' AS column_name, r.raw_price AS raw_value, r.w_price AS reason
FROM rk_products r JOIN v_products v USING (file_id) WHERE r.w_price IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_products' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'cost' AS column_name, r.raw_cost AS raw_value, r.w_cost AS reason
FROM rk_products r JOIN v_products v USING (file_id) WHERE r.w_cost IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_products' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'stock_quantity' AS column_name, r.raw_stock_quantity AS raw_value, r.w_stock_quantity AS reason
FROM rk_products r JOIN v_products v USING (file_id) WHERE r.w_stock_quantity IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_products' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'created_date' AS column_name, r.raw_created_date AS raw_value, r.w_created_date AS reason
FROM rk_products r JOIN v_products v USING (file_id) WHERE r.w_created_date IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_customers' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'customer_id' AS column_name, r.raw_customer_id AS raw_value, r.w_customer_id AS reason
FROM rk_customers r JOIN v_customers v USING (file_id) WHERE r.w_customer_id IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_customers' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'first_name' AS column_name, r.raw_first_name AS raw_value, r.w_first_name AS reason
FROM rk_customers r JOIN v_customers v USING (file_id) WHERE r.w_first_name IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_customers' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'last_name' AS column_name, r.raw_last_name AS raw_value, r.w_last_name AS reason
FROM rk_customers r JOIN v_customers v USING (file_id) WHERE r.w_last_name IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_customers' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'email' AS column_name, r.raw_email AS raw_value, r.w_email AS reason
FROM rk_customers r JOIN v_customers v USING (file_id) WHERE r.w_email IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_customers' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'phone' AS column_name, r.raw_phone AS raw_value, r.w_phone AS reason
FROM rk_customers r JOIN v_customers v USING (file_id) WHERE r.w_phone IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_customers' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'birth_date' AS column_name, r.raw_birth_date AS raw_value, r.w_birth_date AS reason
FROM rk_customers r JOIN v_customers v USING (file_id) WHERE r.w_birth_date IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_customers' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'gender' AS column_name, r.raw_gender AS raw_value, r.w_gender AS reason
FROM rk_customers r JOIN v_customers v USING (file_id) WHERE r.w_gender IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_customers' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'city' AS column_name, r.raw_city AS raw_value, r.w_city AS reason
FROM rk_customers r JOIN v_customers v USING (file_id) WHERE r.w_city IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_customers' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'state' AS column_name, r.raw_state AS raw_value, r.w_state AS reason
FROM rk_customers r JOIN v_customers v USING (file_id) WHERE r.w_state IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_customers' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'region_id' AS column_name, r.raw_region_id AS raw_value, r.w_region_id AS reason
FROM rk_customers r JOIN v_customers v USING (file_id) WHERE r.w_region_id IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_customers' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'registration_date' AS column_name, r.raw_registration_date AS raw_value, r.w_registration_date AS reason
FROM rk_customers r JOIN v_customers v USING (file_id) WHERE r.w_registration_date IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_customers' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'customer_segment' AS column_name, r.raw_customer_segment AS raw_value, r.w_customer_segment AS reason
FROM rk_customers r JOIN v_customers v USING (file_id) WHERE r.w_customer_segment IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_orders' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'order_id' AS column_name, r.raw_order_id AS raw_value, r.w_order_id AS reason
FROM rk_orders r JOIN v_orders v USING (file_id) WHERE r.w_order_id IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_orders' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'customer_id' AS column_name, r.raw_customer_id AS raw_value, r.w_customer_id AS reason
FROM rk_orders r JOIN v_orders v USING (file_id) WHERE r.w_customer_id IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_orders' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'order_date' AS column_name, r.raw_order_date AS raw_value, r.w_order_date AS reason
FROM rk_orders r JOIN v_orders v USING (file_id) WHERE r.w_order_date IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_orders' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'status' AS column_name, r.raw_status AS raw_value, r.w_status AS reason
FROM rk_orders r JOIN v_orders v USING (file_id) WHERE r.w_status IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_orders' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'channel' AS column_name, r.raw_channel AS raw_value, r.w_channel AS reason
FROM rk_orders r JOIN v_orders v USING (file_id) WHERE r.w_channel IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_orders' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'total_amount' AS column_name, r.raw_total_amount AS raw_value, r.w_total_amount AS reason
FROM rk_orders r JOIN v_orders v USING (file_id) WHERE r.w_total_amount IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_orders' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'shipping_cost' AS column_name, r.raw_shipping_cost AS raw_value, r.w_shipping_cost AS reason
FROM rk_orders r JOIN v_orders v USING (file_id) WHERE r.w_shipping_cost IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_order_items' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'item_id' AS column_name, r.raw_item_id AS raw_value, r.w_item_id AS reason
FROM rk_order_items r JOIN v_order_items v USING (file_id) WHERE r.w_item_id IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_order_items' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'order_id' AS column_name, r.raw_order_id AS raw_value, r.w_order_id AS reason
FROM rk_order_items r JOIN v_order_items v USING (file_id) WHERE r.w_order_id IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_order_items' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'product_id' AS column_name, r.raw_product_id AS raw_value, r.w_product_id AS reason
FROM rk_order_items r JOIN v_order_items v USING (file_id) WHERE r.w_product_id IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_order_items' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'quantity' AS column_name, r.raw_quantity AS raw_value, r.w_quantity AS reason
FROM rk_order_items r JOIN v_order_items v USING (file_id) WHERE r.w_quantity IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_order_items' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'unit_price' AS column_name, r.raw_unit_price AS raw_value, r.w_unit_price AS reason
FROM rk_order_items r JOIN v_order_items v USING (file_id) WHERE r.w_unit_price IS NOT NULL
UNION ALL
SELECT r.file_id, v.file_name, 'stg_order_items' AS table_name, CAST(r.rn AS BIGINT) AS stg_row_number,
  'total_price' AS column_name, r.raw_total_price AS raw_value, r.w_total_price AS reason
FROM rk_order_items r JOIN v_order_items v USING (file_id) WHERE r.w_total_price IS NOT NULL
