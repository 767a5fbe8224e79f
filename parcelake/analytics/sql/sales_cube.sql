WITH lines AS (
    SELECT order_id, customer_state AS state,
           date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
           coalesce(nullif(product_category_name, ''), 'outros') AS category_name,
           coalesce(TRY_CAST(price::VARCHAR AS DECIMAL(18, 2)), 0) AS goods,
           coalesce(TRY_CAST(freight_value::VARCHAR AS DECIMAL(18, 2)), 0) AS charge
    FROM (SELECT DISTINCT * FROM raw_order_items)
    LEFT JOIN (SELECT DISTINCT * FROM raw_orders) USING (order_id)
    LEFT JOIN (SELECT DISTINCT * FROM raw_customers) USING (customer_id)
    LEFT JOIN (SELECT DISTINCT * FROM raw_products) USING (product_id)
)
SELECT grouping(purchase_month, state, category_name)::INT AS rollup_level,
       purchase_month, state, category_name, count(*) AS line_count,
       count(DISTINCT order_id) AS order_count, sum(goods)::DECIMAL(18, 2) AS revenue,
       sum(charge)::DECIMAL(18, 2) AS freight
FROM lines GROUP BY CUBE (purchase_month, state, category_name) HAVING line_count > 0
