WITH typed AS ({project_typed_fields}),
bad AS (SELECT file_id FROM ({bad_value_report}) WHERE table_name = 'stg_orders'),
records AS (
  SELECT t.*, s.modified_ts FROM typed t JOIN stage_files s USING (file_id)
  WHERE starts_with(s.file_name, 'orders.csv') AND order_id IS NOT NULL AND file_id NOT IN (SELECT file_id FROM bad)),
ends AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', (SELECT min(modified_ts) FROM stage_files)),
                                     (SELECT max(modified_ts) FROM stage_files), INTERVAL 1 MONTH)) AS DATE) AS known_month),
standing AS (
  SELECT known_month, order_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month, coalesce(total_amount, 0) AS amount
  FROM ends JOIN records ON modified_ts < known_month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY known_month, order_id ORDER BY modified_ts DESC, file_id DESC, line_no DESC) = 1),
sums AS (SELECT order_month, known_month, count(*) AS orders, sum(amount) AS revenue FROM standing GROUP BY 1, 2),
grid AS (
  SELECT order_month, e.known_month FROM (SELECT order_month, min(known_month) AS first FROM sums GROUP BY 1) JOIN ends e ON e.known_month >= first),
whole AS (
  SELECT g.order_month, g.known_month, coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue
  FROM grid g LEFT JOIN sums s ON s.order_month IS NOT DISTINCT FROM g.order_month AND s.known_month = g.known_month)
SELECT *, revenue - coalesce(lag(revenue) OVER (PARTITION BY order_month ORDER BY known_month), 0) AS change FROM whole
