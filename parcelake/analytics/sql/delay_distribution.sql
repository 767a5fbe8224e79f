WITH orders AS (
    SELECT customer_state AS state,
           order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS delay
    FROM (SELECT DISTINCT * FROM raw_orders)
    LEFT JOIN (SELECT DISTINCT * FROM raw_customers) USING (customer_id)
)
SELECT DISTINCT state, delay::INT AS delivery_delay_days,
       count(*) OVER (PARTITION BY state, delay) AS order_count,
       order_count / count(*) OVER (PARTITION BY state) AS share,
       cume_dist() OVER (PARTITION BY state ORDER BY delay) AS cumulative_share
FROM orders WHERE delay IS NOT NULL
