WITH orders AS (
    SELECT order_id, date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
           order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS delay,
           max(order_delivered_carrier_date::DATE - shipping_limit_date::DATE) AS overrun
    FROM raw_orders LEFT JOIN raw_order_items USING (order_id)
    GROUP BY ALL
)
SELECT purchase_month,
       CASE WHEN overrun IS NULL THEN 'unknown' WHEN overrun <= 0 THEN 'carrier'
            WHEN overrun < delay THEN 'both' ELSE 'seller' END AS cause,
       count(*) AS late_orders, sum(delay)::BIGINT AS days_late
FROM orders WHERE delay > 0 GROUP BY ALL
