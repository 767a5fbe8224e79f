WITH orders AS (
    SELECT DISTINCT *,
           order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS delay
    FROM raw_orders
)
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
       count(*) AS order_count, count(delay) AS measured_count,
       count(*) FILTER (delay > 0) AS late_count, avg(delay) AS mean_delay_days
FROM orders GROUP BY ALL
