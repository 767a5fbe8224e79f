SELECT seller_id, order_id, order_item_id, shipping_limit_date FROM raw_order_items
