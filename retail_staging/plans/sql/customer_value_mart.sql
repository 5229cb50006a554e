{latest_copies},
bought AS (
  SELECT customer_id, count(*) AS orders, min(order_date) AS first_order, max(order_date) AS last_order,
         sum(coalesce(total_amount, 0)) AS revenue
  FROM latest_orders GROUP BY customer_id),
by_category AS (
  SELECT o.customer_id, p.category_id, sum(coalesce(i.total_price, 0)) AS spent
  FROM latest_order_items i JOIN latest_orders o USING (order_id) JOIN latest_products p ON p.product_id = i.product_id
  WHERE p.category_id IS NOT NULL GROUP BY 1, 2),
favourite AS (
  SELECT customer_id, category_id FROM by_category
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY spent DESC, category_id) = 1)
SELECT c.customer_id, c.customer_segment, coalesce(b.orders, 0) AS orders, b.first_order, b.last_order,
       coalesce(b.revenue, 0) AS revenue, rank() OVER (ORDER BY coalesce(b.revenue, 0) DESC) AS revenue_rank,
       f.category_id AS top_category_id
FROM latest_customers c LEFT JOIN bought b USING (customer_id) LEFT JOIN favourite f USING (customer_id)
