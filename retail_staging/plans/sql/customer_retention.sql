{latest_copies},
today AS (SELECT CAST(t AS DATE) AS d FROM t0),
counted AS (
  SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, coalesce(total_amount, 0) AS amount
  FROM latest_orders WHERE customer_id IS NOT NULL AND order_date <= (SELECT d FROM today)),
cohorts AS (SELECT customer_id, min(month) AS cohort FROM counted GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS customers FROM cohorts GROUP BY 1),
grid AS (SELECT cohort, customers, CAST(unnest(range(0, datediff('month', cohort, (SELECT d FROM today)) + 1)) AS INT) AS months_after FROM sizes),
sums AS (
  SELECT cohort, datediff('month', cohort, month) AS months_after, count(DISTINCT customer_id) AS active, count(*) AS orders, sum(amount) AS revenue
  FROM counted JOIN cohorts USING (customer_id) GROUP BY 1, 2)
SELECT cohort, months_after, customers, coalesce(active, 0) AS active, coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue,
       coalesce(active, 0) / customers AS retention
FROM grid LEFT JOIN sums USING (cohort, months_after)
