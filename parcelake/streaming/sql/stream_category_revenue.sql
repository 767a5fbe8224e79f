WITH lines AS (
    SELECT order_purchase_timestamp::DATE AS purchase_date,
           coalesce(nullif(product_category_name, ''), 'outros') AS category_name,
           coalesce(TRY_CAST(price::VARCHAR AS DECIMAL(18, 2)), 0) AS goods,
           coalesce(TRY_CAST(freight_value::VARCHAR AS DECIMAL(18, 2)), 0) AS charge
    FROM (SELECT DISTINCT * FROM raw_order_items)
    LEFT JOIN (SELECT DISTINCT * FROM raw_orders) USING (order_id)
    LEFT JOIN (SELECT DISTINCT * FROM raw_products) USING (product_id)
)
SELECT purchase_date, category_name, count(*) AS line_count, sum(goods)::DECIMAL(18, 2) AS revenue,
       sum(charge)::DECIMAL(18, 2) AS freight
FROM lines GROUP BY ALL
