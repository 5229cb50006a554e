WITH t0 AS (SELECT max(modified_ts) AS t FROM stage_files),
cur AS (
  SELECT file_id, file_name, file_size, modified_ts, checksum FROM (
    SELECT s.*, row_number() OVER (PARTITION BY file_name ORDER BY modified_ts DESC, file_id DESC) AS rn
    FROM stage_files s WHERE modified_ts <= (SELECT t FROM t0)
  ) WHERE rn = 1
),
files_products AS (SELECT * FROM cur WHERE starts_with(file_name, 'products.csv')),
txt_products AS (SELECT r.file_id, r.line_no, r.product_id AS raw_product_id, r.product_name AS raw_product_name, r.category_id AS raw_category_id, r.supplier_id AS raw_supplier_id, r.price AS raw_price, r.cost AS raw_cost, r.stock_quantity AS raw_stock_quantity, r.created_date AS raw_created_date, CASE WHEN r.product_id IN ('', 'null', 'NULL') THEN NULL ELSE r.product_id END AS product_id, CASE WHEN r.product_name IN ('', 'null', 'NULL') THEN NULL ELSE r.product_name END AS product_name, CASE WHEN r.category_id IN ('', 'null', 'NULL') THEN NULL ELSE r.category_id END AS category_id, CASE WHEN r.supplier_id IN ('', 'null', 'NULL') THEN NULL ELSE r.supplier_id END AS supplier_id, CASE WHEN r.price IN ('', 'null', 'NULL') THEN NULL ELSE r.price END AS price, CASE WHEN r.cost IN ('', 'null', 'NULL') THEN NULL ELSE r.cost END AS cost, CASE WHEN r.stock_quantity IN ('', 'null', 'NULL') THEN NULL ELSE r.stock_quantity END AS stock_quantity, CASE WHEN r.created_date IN ('', 'null', 'NULL') THEN NULL ELSE r.created_date END AS created_date FROM raw_products r JOIN files_products f USING (file_id)),
why_products AS (SELECT *, CASE WHEN product_id IS NULL THEN NULL WHEN NOT regexp_matches(product_id, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(product_id AS DECIMAL(38,0)) IS NULL OR try_cast(product_id AS DECIMAL(38,0)) < -9223372036854775808 OR try_cast(product_id AS DECIMAL(38,0)) > 9223372036854775807 THEN 'range' END AS w_product_id, CASE WHEN product_name IS NOT NULL AND length(product_name) > 200 THEN 'length' END AS w_product_name, CASE WHEN category_id IS NULL THEN NULL WHEN NOT regexp_matches(category_id, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(category_id AS DECIMAL(38,0)) IS NULL OR try_cast(category_id AS DECIMAL(38,0)) < -9223372036854775808 OR try_cast(category_id AS DECIMAL(38,0)) > 9223372036854775807 THEN 'range' END AS w_category_id, CASE WHEN supplier_id IS NULL THEN NULL WHEN NOT regexp_matches(supplier_id, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(supplier_id AS DECIMAL(38,0)) IS NULL OR try_cast(supplier_id AS DECIMAL(38,0)) < -9223372036854775808 OR try_cast(supplier_id AS DECIMAL(38,0)) > 9223372036854775807 THEN 'range' END AS w_supplier_id, CASE WHEN price IS NULL THEN NULL WHEN NOT regexp_matches(price, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(price AS DECIMAL(38,2)) IS NULL OR abs(try_cast(price AS DECIMAL(38,2))) >= 10000000000 THEN 'range' END AS w_price, CASE WHEN cost IS NULL THEN NULL WHEN NOT regexp_matches(cost, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(cost AS DECIMAL(38,2)) IS NULL OR abs(try_cast(cost AS DECIMAL(38,2))) >= 10000000000 THEN 'range' END AS w_cost, CASE WHEN stock_quantity IS NULL THEN NULL WHEN NOT regexp_matches(stock_quantity, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(stock_quantity AS DECIMAL(38,0)) IS NULL OR try_cast(stock_quantity AS DECIMAL(38,0)) < -9223372036854775808 OR try_cast(stock_quantity AS DECIMAL(38,0)) > 9223372036854775807 THEN 'range' END AS w_stock_quantity, CASE WHEN created_date IS NULL THEN NULL WHEN NOT regexp_matches(created_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') OR try_strptime(created_date, '%Y-%m-%d') IS NULL THEN 'date' END AS w_created_date FROM txt_products),
conv_products AS (SELECT file_id, line_no, CASE WHEN w_product_id IS NULL AND product_id IS NOT NULL THEN CAST(try_cast(product_id AS DECIMAL(38,0)) AS BIGINT) END AS product_id, CASE WHEN w_product_name IS NULL THEN product_name END AS product_name, CASE WHEN w_category_id IS NULL AND category_id IS NOT NULL THEN CAST(try_cast(category_id AS DECIMAL(38,0)) AS BIGINT) END AS category_id, CASE WHEN w_supplier_id IS NULL AND supplier_id IS NOT NULL THEN CAST(try_cast(supplier_id AS DECIMAL(38,0)) AS BIGINT) END AS supplier_id, CASE WHEN w_price IS NULL AND price IS NOT NULL THEN CAST(try_cast(price AS DECIMAL(38,2)) AS DECIMAL(12,2)) END AS price, CASE WHEN w_cost IS NULL AND cost IS NOT NULL THEN CAST(try_cast(cost AS DECIMAL(38,2)) AS DECIMAL(12,2)) END AS cost, CASE WHEN w_stock_quantity IS NULL AND stock_quantity IS NOT NULL THEN CAST(try_cast(stock_quantity AS DECIMAL(38,0)) AS BIGINT) END AS stock_quantity, CASE WHEN w_created_date IS NULL AND created_date IS NOT NULL THEN CAST(try_strptime(created_date, '%Y-%m-%d') AS DATE) END AS created_date, (CASE WHEN w_product_id IS NOT NULL THEN 'product_id' WHEN w_product_name IS NOT NULL THEN 'product_name' WHEN w_category_id IS NOT NULL THEN 'category_id' WHEN w_supplier_id IS NOT NULL THEN 'supplier_id' WHEN w_price IS NOT NULL THEN 'price' WHEN w_cost IS NOT NULL THEN 'cost' WHEN w_stock_quantity IS NOT NULL THEN 'stock_quantity' WHEN w_created_date IS NOT NULL THEN 'created_date' END) IS NOT NULL AS bad, CASE WHEN w_product_id IS NOT NULL THEN 'product_id' WHEN w_product_name IS NOT NULL THEN 'product_name' WHEN w_category_id IS NOT NULL THEN 'category_id' WHEN w_supplier_id IS NOT NULL THEN 'supplier_id' WHEN w_price IS NOT NULL THEN 'price' WHEN w_cost IS NOT NULL THEN 'cost' WHEN w_stock_quantity IS NOT NULL THEN 'stock_quantity' WHEN w_created_date IS NOT NULL THEN 'created_date' END AS bad_column, CAST((CASE WHEN w_product_id IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_product_name IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_category_id IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_supplier_id IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_price IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_cost IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_stock_quantity IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_created_date IS NOT NULL THEN 1 ELSE 0 END) AS INTEGER) AS bad_fields, rank() OVER (PARTITION BY file_id ORDER BY line_no) AS rn FROM why_products),
stg_products AS (
  SELECT c.product_id, c.product_name, c.category_id, c.supplier_id, c.price, c.cost, c.stock_quantity, c.created_date, f.file_name AS stg_file_name, CAST(c.rn AS BIGINT) AS stg_row_number,
         f.modified_ts, f.file_id
  FROM conv_products c JOIN files_products f USING (file_id)
  WHERE NOT EXISTS (SELECT 1 FROM conv_products WHERE bad))

SELECT stg_file_name, stg_row_number, product_id, 'price_band' AS rule FROM stg_products
  WHERE price IS NOT NULL AND category_id IS NOT NULL AND (price < CASE WHEN category_id IN (1, 2) THEN 800 WHEN category_id IN (3, 5) THEN 300 WHEN category_id IN (6, 7) THEN 150 ELSE 20 END OR price > CASE WHEN category_id IN (1, 2) THEN 5000 WHEN category_id IN (3, 5) THEN 2000 WHEN category_id IN (6, 7) THEN 1500 ELSE 200 END)
UNION ALL SELECT stg_file_name, stg_row_number, product_id, 'cost_ratio' FROM stg_products
  WHERE abs(cost - price * 0.6) > 0.01
UNION ALL SELECT stg_file_name, stg_row_number, product_id, 'stock_range' FROM stg_products
  WHERE stock_quantity < 10 OR stock_quantity > 500
