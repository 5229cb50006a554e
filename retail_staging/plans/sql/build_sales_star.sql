{latest_copies}
SELECT i.item_id, i.order_id, i.product_id, o.customer_id, o.order_date, o.channel, c.region_id, c.customer_segment,
       p.category_id, p.supplier_id, i.quantity, i.total_price, p.cost,
       CAST(i.total_price - CAST(i.quantity AS DECIMAL(19,0)) * p.cost AS DECIMAL(38,2)) AS margin
FROM latest_order_items i
LEFT JOIN latest_orders o USING (order_id)
LEFT JOIN latest_customers c ON c.customer_id = o.customer_id
LEFT JOIN latest_products p ON p.product_id = i.product_id
