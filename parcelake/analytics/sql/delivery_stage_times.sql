WITH durations AS (
    SELECT customer_state AS state, unnest(['approval', 'handling', 'transit', 'total']) AS stage,
           epoch(unnest([order_approved_at - order_purchase_timestamp,
                         order_delivered_carrier_date - order_approved_at,
                         order_delivered_customer_date - order_delivered_carrier_date,
                         order_delivered_customer_date - order_purchase_timestamp])) / 3600 AS h
    FROM (SELECT DISTINCT * FROM raw_orders)
    LEFT JOIN (SELECT DISTINCT * FROM raw_customers) USING (customer_id)
)
SELECT state, stage, count(*) AS order_count, avg(h) AS mean_hours,
       list(h ORDER BY h)[(order_count + 1) // 2] AS median_hours,
       list(h ORDER BY h)[(9 * order_count + 9) // 10] AS p90_hours
FROM durations WHERE h >= 0 GROUP BY state, stage
