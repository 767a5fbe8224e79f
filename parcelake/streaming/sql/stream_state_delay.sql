WITH orders AS (
    SELECT customer_state AS state,
           order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS delay
    FROM order_updates
    LEFT JOIN (SELECT DISTINCT * FROM raw_customers) USING (customer_id)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT state, count(*) AS order_count, count(delay) AS measured_count,
       count(*) FILTER (delay > 0) AS late_count, avg(delay) AS mean_delay_days
FROM orders GROUP BY state
