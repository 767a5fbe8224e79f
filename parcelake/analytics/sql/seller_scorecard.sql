WITH lines AS (
    SELECT seller_id, order_id, order_delivered_carrier_date > shipping_limit_date AS missed,
           order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS delay,
           coalesce(TRY_CAST(price::VARCHAR AS DECIMAL(18, 2)), 0) AS goods
    FROM (SELECT DISTINCT seller_id FROM raw_sellers)
    LEFT JOIN (SELECT DISTINCT * FROM raw_order_items) USING (seller_id)
    LEFT JOIN (SELECT DISTINCT * FROM raw_orders) USING (order_id)
)
SELECT seller_id, count(order_id) AS line_count, count(DISTINCT order_id) AS order_count,
       sum(goods)::DECIMAL(18, 2) AS revenue,
       count(DISTINCT order_id) FILTER (delay IS NOT NULL) AS measured_orders,
       count(DISTINCT order_id) FILTER (delay > 0) AS late_orders,
       late_orders / nullif(measured_orders, 0) AS late_share,
       count(*) FILTER (missed) AS missed_limit_lines
FROM lines GROUP BY seller_id
