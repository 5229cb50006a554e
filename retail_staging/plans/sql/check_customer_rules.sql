WITH t0 AS (SELECT max(modified_ts) AS t FROM stage_files),
cur AS (
  SELECT file_id, file_name, file_size, modified_ts, checksum FROM (
    SELECT s.*, row_number() OVER (PARTITION BY file_name ORDER BY modified_ts DESC, file_id DESC) AS rn
    FROM stage_files s WHERE modified_ts <= (SELECT t FROM t0)
  ) WHERE rn = 1
),
files_customers AS (SELECT * FROM cur WHERE starts_with(file_name, 'customers.csv')),
txt_customers AS (SELECT r.file_id, r.line_no, r.customer_id AS raw_customer_id, r.first_name AS raw_first_name, r.last_name AS raw_last_name, r.email AS raw_email, r.phone AS raw_phone, r.birth_date AS raw_birth_date, r.gender AS raw_gender, r.city AS raw_city, r.state AS raw_state, r.region_id AS raw_region_id, r.registration_date AS raw_registration_date, r.customer_segment AS raw_customer_segment, CASE WHEN r.customer_id IN ('', 'null', 'NULL') THEN NULL ELSE r.customer_id END AS customer_id, CASE WHEN r.first_name IN ('', 'null', 'NULL') THEN NULL ELSE r.first_name END AS first_name, CASE WHEN r.last_name IN ('', 'null', 'NULL') THEN NULL ELSE r.last_name END AS last_name, CASE WHEN r.email IN ('', 'null', 'NULL') THEN NULL ELSE r.email END AS email, CASE WHEN r.phone IN ('', 'null', 'NULL') THEN NULL ELSE r.phone END AS phone, CASE WHEN r.birth_date IN ('', 'null', 'NULL') THEN NULL ELSE r.birth_date END AS birth_date, CASE WHEN r.gender IN ('', 'null', 'NULL') THEN NULL ELSE r.gender END AS gender, CASE WHEN r.city IN ('', 'null', 'NULL') THEN NULL ELSE r.city END AS city, CASE WHEN r.state IN ('', 'null', 'NULL') THEN NULL ELSE r.state END AS state, CASE WHEN r.region_id IN ('', 'null', 'NULL') THEN NULL ELSE r.region_id END AS region_id, CASE WHEN r.registration_date IN ('', 'null', 'NULL') THEN NULL ELSE r.registration_date END AS registration_date, CASE WHEN r.customer_segment IN ('', 'null', 'NULL') THEN NULL ELSE r.customer_segment END AS customer_segment FROM raw_customers r JOIN files_customers f USING (file_id)),
why_customers AS (SELECT *, CASE WHEN customer_id IS NULL THEN NULL WHEN NOT regexp_matches(customer_id, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(customer_id AS DECIMAL(38,0)) IS NULL OR try_cast(customer_id AS DECIMAL(38,0)) < -9223372036854775808 OR try_cast(customer_id AS DECIMAL(38,0)) > 9223372036854775807 THEN 'range' END AS w_customer_id, CASE WHEN first_name IS NOT NULL AND length(first_name) > 100 THEN 'length' END AS w_first_name, CASE WHEN last_name IS NOT NULL AND length(last_name) > 100 THEN 'length' END AS w_last_name, CASE WHEN email IS NOT NULL AND length(email) > 200 THEN 'length' END AS w_email, CASE WHEN phone IS NOT NULL AND length(phone) > 50 THEN 'length' END AS w_phone, CASE WHEN birth_date IS NULL THEN NULL WHEN NOT regexp_matches(birth_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') OR try_strptime(birth_date, '%Y-%m-%d') IS NULL THEN 'date' END AS w_birth_date, CASE WHEN gender IS NOT NULL AND length(gender) > 1 THEN 'length' END AS w_gender, CASE WHEN city IS NOT NULL AND length(city) > 150 THEN 'length' END AS w_city, CASE WHEN state IS NOT NULL AND length(state) > 2 THEN 'length' END AS w_state, CASE WHEN region_id IS NULL THEN NULL WHEN NOT regexp_matches(region_id, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(region_id AS DECIMAL(38,0)) IS NULL OR try_cast(region_id AS DECIMAL(38,0)) < -9223372036854775808 OR try_cast(region_id AS DECIMAL(38,0)) > 9223372036854775807 THEN 'range' END AS w_region_id, CASE WHEN registration_date IS NULL THEN NULL WHEN NOT regexp_matches(registration_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') OR try_strptime(registration_date, '%Y-%m-%d') IS NULL THEN 'date' END AS w_registration_date, CASE WHEN customer_segment IS NOT NULL AND length(customer_segment) > 50 THEN 'length' END AS w_customer_segment FROM txt_customers),
conv_customers AS (SELECT file_id, line_no, CASE WHEN w_customer_id IS NULL AND customer_id IS NOT NULL THEN CAST(try_cast(customer_id AS DECIMAL(38,0)) AS BIGINT) END AS customer_id, CASE WHEN w_first_name IS NULL THEN first_name END AS first_name, CASE WHEN w_last_name IS NULL THEN last_name END AS last_name, CASE WHEN w_email IS NULL THEN email END AS email, CASE WHEN w_phone IS NULL THEN phone END AS phone, CASE WHEN w_birth_date IS NULL AND birth_date IS NOT NULL THEN CAST(try_strptime(birth_date, '%Y-%m-%d') AS DATE) END AS birth_date, CASE WHEN w_gender IS NULL THEN gender END AS gender, CASE WHEN w_city IS NULL THEN city END AS city, CASE WHEN w_state IS NULL THEN state END AS state, CASE WHEN w_region_id IS NULL AND region_id IS NOT NULL THEN CAST(try_cast(region_id AS DECIMAL(38,0)) AS BIGINT) END AS region_id, CASE WHEN w_registration_date IS NULL AND registration_date IS NOT NULL THEN CAST(try_strptime(registration_date, '%Y-%m-%d') AS DATE) END AS registration_date, CASE WHEN w_customer_segment IS NULL THEN customer_segment END AS customer_segment, (CASE WHEN w_customer_id IS NOT NULL THEN 'customer_id' WHEN w_first_name IS NOT NULL THEN 'first_name' WHEN w_last_name IS NOT NULL THEN 'last_name' WHEN w_email IS NOT NULL THEN 'email' WHEN w_phone IS NOT NULL THEN 'phone' WHEN w_birth_date IS NOT NULL THEN 'birth_date' WHEN w_gender IS NOT NULL THEN 'gender' WHEN w_city IS NOT NULL THEN 'city' WHEN w_state IS NOT NULL THEN 'state' WHEN w_region_id IS NOT NULL THEN 'region_id' WHEN w_registration_date IS NOT NULL THEN 'registration_date' WHEN w_customer_segment IS NOT NULL THEN 'customer_segment' END) IS NOT NULL AS bad, CASE WHEN w_customer_id IS NOT NULL THEN 'customer_id' WHEN w_first_name IS NOT NULL THEN 'first_name' WHEN w_last_name IS NOT NULL THEN 'last_name' WHEN w_email IS NOT NULL THEN 'email' WHEN w_phone IS NOT NULL THEN 'phone' WHEN w_birth_date IS NOT NULL THEN 'birth_date' WHEN w_gender IS NOT NULL THEN 'gender' WHEN w_city IS NOT NULL THEN 'city' WHEN w_state IS NOT NULL THEN 'state' WHEN w_region_id IS NOT NULL THEN 'region_id' WHEN w_registration_date IS NOT NULL THEN 'registration_date' WHEN w_customer_segment IS NOT NULL THEN 'customer_segment' END AS bad_column, CAST((CASE WHEN w_customer_id IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_first_name IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_last_name IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_email IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_phone IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_birth_date IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_gender IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_city IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_state IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_region_id IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_registration_date IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_customer_segment IS NOT NULL THEN 1 ELSE 0 END) AS INTEGER) AS bad_fields, rank() OVER (PARTITION BY file_id ORDER BY line_no) AS rn FROM why_customers),
stg_customers AS (
  SELECT c.customer_id, c.first_name, c.last_name, c.email, c.phone, c.birth_date, c.gender, c.city, c.state, c.region_id, c.registration_date, c.customer_segment, f.file_name AS stg_file_name, CAST(c.rn AS BIGINT) AS stg_row_number,
         f.modified_ts, f.file_id
  FROM conv_customers c JOIN files_customers f USING (file_id)
  WHERE NOT EXISTS (SELECT 1 FROM conv_customers WHERE bad)),
files_regions AS (SELECT * FROM cur WHERE starts_with(file_name, 'regions.csv')),
txt_regions AS (SELECT r.file_id, r.line_no, r.region_id AS raw_region_id, r.region_name AS raw_region_name, r.region_code AS raw_region_code, CASE WHEN r.region_id IN ('', 'null', 'NULL') THEN NULL ELSE r.region_id END AS region_id, CASE WHEN r.region_name IN ('', 'null', 'NULL') THEN NULL ELSE r.region_name END AS region_name, CASE WHEN r.region_code IN ('', 'null', 'NULL') THEN NULL ELSE r.region_code END AS region_code FROM raw_regions r JOIN files_regions f USING (file_id)),
why_regions AS (SELECT *, CASE WHEN region_id IS NULL THEN NULL WHEN NOT regexp_matches(region_id, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'number' WHEN try_cast(region_id AS DECIMAL(38,0)) IS NULL OR try_cast(region_id AS DECIMAL(38,0)) < -9223372036854775808 OR try_cast(region_id AS DECIMAL(38,0)) > 9223372036854775807 THEN 'range' END AS w_region_id, CASE WHEN region_name IS NOT NULL AND length(region_name) > 100 THEN 'length' END AS w_region_name, CASE WHEN region_code IS NOT NULL AND length(region_code) > 10 THEN 'length' END AS w_region_code FROM txt_regions),
conv_regions AS (SELECT file_id, line_no, CASE WHEN w_region_id IS NULL AND region_id IS NOT NULL THEN CAST(try_cast(region_id AS DECIMAL(38,0)) AS BIGINT) END AS region_id, CASE WHEN w_region_name IS NULL THEN region_name END AS region_name, CASE WHEN w_region_code IS NULL THEN region_code END AS region_code, (CASE WHEN w_region_id IS NOT NULL THEN 'region_id' WHEN w_region_name IS NOT NULL THEN 'region_name' WHEN w_region_code IS NOT NULL THEN 'region_code' END) IS NOT NULL AS bad, CASE WHEN w_region_id IS NOT NULL THEN 'region_id' WHEN w_region_name IS NOT NULL THEN 'region_name' WHEN w_region_code IS NOT NULL THEN 'region_code' END AS bad_column, CAST((CASE WHEN w_region_id IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_region_name IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN w_region_code IS NOT NULL THEN 1 ELSE 0 END) AS INTEGER) AS bad_fields, rank() OVER (PARTITION BY file_id ORDER BY line_no) AS rn FROM why_regions),
stg_regions AS (
  SELECT c.region_id, c.region_name, c.region_code, f.file_name AS stg_file_name, CAST(c.rn AS BIGINT) AS stg_row_number,
         f.modified_ts, f.file_id
  FROM conv_regions c JOIN files_regions f USING (file_id)
  WHERE NOT EXISTS (SELECT 1 FROM conv_regions WHERE bad))

SELECT stg_file_name, stg_row_number, customer_id, 'gender' AS rule FROM stg_customers WHERE gender NOT IN ('M', 'F')
UNION ALL SELECT stg_file_name, stg_row_number, customer_id, 'segment' FROM stg_customers
  WHERE customer_segment NOT IN ('Bronze', 'Prata', 'Ouro', 'Platinum')
UNION ALL SELECT stg_file_name, stg_row_number, customer_id, 'region' FROM stg_customers c
  WHERE region_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_regions r WHERE r.region_id = c.region_id)
UNION ALL SELECT stg_file_name, stg_row_number, customer_id, 'age' FROM stg_customers
  WHERE (year(registration_date) - year(birth_date) - CASE WHEN month(registration_date) < month(birth_date) OR (month(registration_date) = month(birth_date) AND day(registration_date) < day(birth_date)) THEN 1 ELSE 0 END) < 18 OR (year(registration_date) - year(birth_date) - CASE WHEN month(registration_date) < month(birth_date) OR (month(registration_date) = month(birth_date) AND day(registration_date) < day(birth_date)) THEN 1 ELSE 0 END) > 70
UNION ALL SELECT stg_file_name, stg_row_number, customer_id, 'registration' FROM stg_customers
  WHERE registration_date > CAST(modified_ts AS DATE)
