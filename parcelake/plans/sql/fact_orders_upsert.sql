WITH exported AS (
    SELECT DISTINCT * REPLACE (order_purchase_timestamp::DATE AS order_purchase_timestamp)
    FROM raw_orders
), newest AS (
    SELECT * EXCLUDE (update_id, updated_at, exported_at)
             REPLACE (order_purchase_timestamp::DATE AS order_purchase_timestamp)
    FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT *,
       (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INT
           AS delivery_delay_days,
       CASE WHEN order_id NOT IN (SELECT order_id FROM exported) THEN 'inserted'
            WHEN order_id IN (SELECT order_id FROM (FROM newest EXCEPT FROM exported))
                THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM (FROM newest UNION ALL FROM exported ANTI JOIN newest USING (order_id))
