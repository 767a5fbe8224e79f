SELECT *,
       (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INT
           AS delivery_delay_days
FROM order_updates
