SELECT * REPLACE (nullif(order_id, '') AS order_id, nullif(customer_id, '') AS customer_id,
                  nullif(order_status, '') AS order_status,
                  order_purchase_timestamp::DATE AS order_purchase_timestamp),
       (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INT
           AS delivery_delay_days
FROM raw_orders
