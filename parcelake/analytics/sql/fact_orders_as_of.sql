WITH newest AS (
    SELECT * EXCLUDE (update_id, updated_at, exported_at)
    FROM order_updates WHERE updated_at < '2025-02-01'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT * REPLACE (order_purchase_timestamp::DATE AS order_purchase_timestamp),
       (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INT
           AS delivery_delay_days
FROM (FROM newest UNION FROM raw_orders ANTI JOIN newest USING (order_id))
