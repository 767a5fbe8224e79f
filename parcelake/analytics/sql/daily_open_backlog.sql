WITH orders AS (
    SELECT customer_state AS state, order_purchase_timestamp::DATE AS opens,
           order_delivered_customer_date::DATE AS closes
    FROM (SELECT DISTINCT * FROM raw_orders)
    LEFT JOIN (SELECT DISTINCT * FROM raw_customers) USING (customer_id)
    WHERE opens IS NOT NULL AND (closes IS NULL OR closes >= opens)
      AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
), calendar AS (
    SELECT unnest(generate_series(min(opens), max(opens), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM orders
)
SELECT state, calendar_date, count(*) FILTER (opens = calendar_date) AS opened,
       count(*) FILTER (closes = calendar_date) AS closed,
       count(*) FILTER (opens <= calendar_date AND (closes IS NULL OR closes > calendar_date))
           AS open_orders
FROM orders, calendar
GROUP BY state, calendar_date
