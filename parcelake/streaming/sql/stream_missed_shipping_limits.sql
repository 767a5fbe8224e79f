SELECT order_id, order_item_id, seller_id, shipping_limit_date, order_delivered_carrier_date,
       epoch(order_delivered_carrier_date - shipping_limit_date) / 3600 AS hours_over
FROM (SELECT DISTINCT * FROM raw_order_items)
JOIN (SELECT DISTINCT * FROM raw_orders) USING (order_id)
WHERE order_delivered_carrier_date > shipping_limit_date
