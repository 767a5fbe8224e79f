SELECT order_id, order_delivered_customer_date, order_estimated_delivery_date,
       (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INT
           AS delivery_delay_days
FROM (SELECT DISTINCT * FROM raw_orders)
ORDER BY order_id LIMIT 5
