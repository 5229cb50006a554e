WITH RECURSIVE plain AS (
  {latest_copies}
  SELECT customer_id, birth_date, nullif(trim(regexp_replace(lower(email), ' +', ' ', 'g'), ' '), '') AS email,
         nullif(trim(regexp_replace(lower(first_name), ' +', ' ', 'g'), ' '), '') AS first_name,
         nullif(trim(regexp_replace(lower(last_name), ' +', ' ', 'g'), ' '), '') AS last_name,
         ltrim(regexp_replace(phone, '[^0-9]', '', 'g'), '0') AS digits
  FROM latest_customers),
customers AS (
  SELECT *, CASE WHEN length(digits) >= 12 AND starts_with(digits, '55') THEN substr(digits, 3)
                 WHEN length(digits) >= 10 THEN digits END AS phone FROM plain),
matches AS (
  SELECT a.customer_id AS a, b.customer_id AS b FROM customers a JOIN customers b ON a.email = b.email
  UNION SELECT a.customer_id, b.customer_id FROM customers a JOIN customers b ON a.birth_date = b.birth_date AND a.phone = b.phone
  UNION SELECT a.customer_id, b.customer_id FROM customers a JOIN customers b
    ON a.birth_date = b.birth_date AND a.first_name = b.first_name AND a.last_name = b.last_name),
reached AS (
  SELECT customer_id AS a, customer_id AS b FROM customers
  UNION SELECT r.a, m.b FROM reached r JOIN matches m ON m.a = r.b)
SELECT a AS customer_id, min(b) AS person_id, count(*) AS accounts FROM reached GROUP BY a
