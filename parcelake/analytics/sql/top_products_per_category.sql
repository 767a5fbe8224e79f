WITH lines AS (
    SELECT product_id, coalesce(nullif(product_category_name, ''), 'outros') AS category_name,
           coalesce(TRY_CAST(price::VARCHAR AS DECIMAL(18, 2)), 0) AS goods
    FROM (SELECT DISTINCT * FROM raw_order_items)
    LEFT JOIN (SELECT DISTINCT * FROM raw_products) USING (product_id)
    WHERE product_id IS NOT NULL
)
SELECT category_name,
       row_number() OVER (in_category ORDER BY sum(goods) DESC, product_id)::INT AS position,
       product_id, sum(goods)::DECIMAL(18, 2) AS revenue, count(*) AS line_count,
       revenue::DOUBLE / nullif(sum(sum(goods)) OVER in_category, 0)::DOUBLE AS category_share
FROM lines GROUP BY category_name, product_id
WINDOW in_category AS (PARTITION BY category_name)
QUALIFY position <= 10
