SELECT DISTINCT * EXCLUDE (shipping_limit_date) FROM raw_order_items
