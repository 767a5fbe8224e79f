WITH lines AS (
    SELECT seller_state, customer_state, order_id,
           order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS delay,
           coalesce(TRY_CAST(freight_value::VARCHAR AS DECIMAL(18, 2)), 0) AS charge,
           row_number() OVER (PARTITION BY order_id, seller_state) = 1 AS is_first
    FROM (SELECT DISTINCT * FROM raw_order_items)
    LEFT JOIN (SELECT DISTINCT * FROM raw_sellers) USING (seller_id)
    LEFT JOIN (SELECT DISTINCT * FROM raw_orders) USING (order_id)
    LEFT JOIN (SELECT DISTINCT * FROM raw_customers) USING (customer_id)
)
SELECT seller_state, customer_state, count(*) AS line_count, sum(charge)::DECIMAL(18, 2) AS freight,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (delay > 0) AS late_orders,
       avg(delay) FILTER (is_first) AS mean_delay_days
FROM lines GROUP BY ALL
