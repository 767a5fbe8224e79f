WITH lines AS (
    SELECT order_id, order_status, customer_state AS state,
           (DATE '2025-01-01' - order_estimated_delivery_date::DATE)::INT AS days_overdue,
           coalesce(TRY_CAST(price::VARCHAR AS DECIMAL(18, 2)), 0) AS goods
    FROM (SELECT DISTINCT * FROM raw_orders)
    LEFT JOIN (SELECT DISTINCT * FROM raw_customers) USING (customer_id)
    LEFT JOIN (SELECT DISTINCT * FROM raw_order_items) USING (order_id)
    WHERE order_delivered_customer_date IS NULL AND days_overdue > 0
      AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
)
SELECT order_id, order_status, days_overdue, state, sum(goods)::DECIMAL(18, 2) AS goods_value
FROM lines GROUP BY ALL
