SELECT order_id,
       (order_estimated_delivery_date::DATE - order_purchase_timestamp::DATE)::INT AS promised_days,
       (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INT AS actual_days,
       (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INT
           AS delivery_delay_days
FROM raw_orders
