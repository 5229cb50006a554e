{latest_copies},
facts AS (
{build_sales_star}
)
SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS month, f.region_id, f.category_id, f.channel,
       any_value(r.region_name) AS region_name, any_value(c.category_name) AS category_name,
       count(DISTINCT f.order_id) AS orders, count(*) AS lines, CAST(sum(f.quantity) AS BIGINT) AS units,
       sum(f.total_price) AS revenue, sum(f.margin) AS margin
FROM facts f
LEFT JOIN latest_regions r ON r.region_id = f.region_id
LEFT JOIN latest_categories c ON c.category_id = f.category_id
GROUP BY 1, 2, 3, 4
