WITH shipments AS (
    SELECT DISTINCT seller_id, order_id, order_delivered_customer_date::DATE AS delivery_date,
           order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS delay
    FROM (SELECT DISTINCT * FROM raw_order_items)
    LEFT JOIN (SELECT DISTINCT * FROM raw_orders) USING (order_id)
    WHERE seller_id IS NOT NULL AND delay IS NOT NULL
)
SELECT DISTINCT seller_id, delivery_date,
       count(*) OVER (PARTITION BY seller_id, delivery_date) AS day_orders,
       count(*) OVER recent AS window_orders,
       count(*) FILTER (delay > 0) OVER recent AS window_late,
       window_late / window_orders AS late_share
FROM shipments
WINDOW recent AS (PARTITION BY seller_id ORDER BY delivery_date
                  RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
