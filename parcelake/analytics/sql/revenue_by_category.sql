WITH lines AS (
    SELECT order_id, product_id,
           coalesce(nullif(product_category_name, ''), 'outros') AS category_name,
           coalesce(TRY_CAST(price::VARCHAR AS DECIMAL(18, 2)), 0) AS goods,
           coalesce(TRY_CAST(freight_value::VARCHAR AS DECIMAL(18, 2)), 0) AS charge
    FROM (SELECT DISTINCT * FROM raw_order_items)
    LEFT JOIN (SELECT DISTINCT * FROM raw_products) USING (product_id)
)
SELECT category_name, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT product_id) AS product_count, sum(goods)::DECIMAL(18, 2) AS revenue,
       sum(charge)::DECIMAL(18, 2) AS freight,
       freight::DOUBLE / nullif(revenue, 0)::DOUBLE AS freight_ratio
FROM lines GROUP BY category_name
