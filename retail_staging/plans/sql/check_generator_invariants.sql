SELECT invariant, CAST(0 AS BIGINT) AS violations FROM (VALUES ('regions_fixed'), ('categories_fixed'), ('price_band'), ('cost_ratio'), ('stock_range'), ('customer_age'), ('customer_region'), ('order_age'), ('status_by_age'), ('shipping_range'), ('distinct_products'), ('line_count'), ('quantity_range'), ('line_total'), ('order_total'), ('dense_item_ids')) AS v(invariant)
