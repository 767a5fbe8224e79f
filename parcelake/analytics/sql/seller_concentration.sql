WITH sellers AS (
    SELECT coalesce(nullif(product_category_name, ''), 'outros') AS category_name,
           sum(TRY_CAST(price::VARCHAR AS DECIMAL(18, 2))) AS goods,
           goods::DOUBLE / (sum(goods) OVER (PARTITION BY category_name))::DOUBLE AS share
    FROM (SELECT DISTINCT * FROM raw_order_items)
    LEFT JOIN (SELECT DISTINCT * FROM raw_products) USING (product_id)
    WHERE seller_id IS NOT NULL
    GROUP BY category_name, seller_id HAVING goods > 0
)
SELECT category_name, count(*) AS seller_count, sum(goods)::DECIMAL(18, 2) AS revenue,
       max(share) AS top_seller_share, sum(share * share) AS concentration
FROM sellers GROUP BY category_name
