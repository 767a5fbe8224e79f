WITH orders AS (
    SELECT DISTINCT *,
           CASE WHEN order_delivered_customer_date IS NOT NULL THEN 3
                WHEN order_delivered_carrier_date IS NOT NULL THEN 2
                WHEN order_approved_at IS NOT NULL THEN 1 ELSE 0 END AS reached
    FROM raw_orders
)
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
       count(*) AS order_count, count(*) FILTER (reached >= 1) AS approved_count,
       count(*) FILTER (reached >= 2) AS shipped_count,
       count(*) FILTER (reached = 3) AS delivered_count,
       count(*) FILTER (order_status IN ('canceled', 'unavailable')) AS abandoned_count
FROM orders GROUP BY ALL
