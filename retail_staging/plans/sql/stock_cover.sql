{latest_copies},
sold AS (
  SELECT i.product_id, CAST(sum(coalesce(i.quantity, 0)) AS BIGINT) AS units_sold
  FROM latest_order_items i JOIN latest_orders o USING (order_id)
  WHERE o.order_date > CAST((SELECT t FROM t0) AS DATE) - 90 AND o.order_date <= CAST((SELECT t FROM t0) AS DATE)
  GROUP BY i.product_id)
SELECT p.product_id, p.product_name, p.supplier_id, p.stock_quantity, coalesce(s.units_sold, 0) AS units_sold,
       CASE WHEN s.units_sold > 0 THEN CAST(p.stock_quantity AS DOUBLE) * 90 / s.units_sold END AS days_left
FROM latest_products p LEFT JOIN sold s USING (product_id)
