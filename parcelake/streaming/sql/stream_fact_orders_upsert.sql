SELECT * EXCLUDE (update_id, updated_at, exported_at)
         REPLACE (order_purchase_timestamp::DATE AS order_purchase_timestamp),
       (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INT
           AS delivery_delay_days,
       update_id
FROM (FROM raw_orders UNION ALL BY NAME FROM order_updates)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) = 1
