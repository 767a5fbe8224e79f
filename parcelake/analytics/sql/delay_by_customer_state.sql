WITH orders AS (
    SELECT customer_state AS state,
           order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS delay
    FROM (SELECT DISTINCT * FROM raw_orders)
    LEFT JOIN (SELECT DISTINCT * FROM raw_customers) USING (customer_id)
)
SELECT state, count(*) AS order_count, count(delay) AS measured_count,
       count(*) FILTER (delay > 0) AS late_count, avg((delay > 0)::INT) AS late_share,
       avg(delay) AS mean_delay_days, max(delay)::INT AS max_delay_days
FROM orders GROUP BY state
