{latest_copies},
baskets AS (
  SELECT DISTINCT order_id, product_id FROM latest_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
per_product AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_both, a.n AS orders_a, b.n AS orders_b,
       CAST(orders_both AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM baskets) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN per_product a ON a.product_id = product_a JOIN per_product b ON b.product_id = product_b
