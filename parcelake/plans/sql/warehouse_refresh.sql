WITH sizes (source, row_count) AS (
    SELECT 'orders', count(*) FROM raw_orders
    UNION ALL SELECT 'order_items', count(*) FROM raw_order_items
    UNION ALL SELECT 'customers', count(*) FROM raw_customers
    UNION ALL SELECT 'products', count(*) FROM raw_products
    UNION ALL SELECT 'sellers', count(*) FROM raw_sellers
    UNION ALL SELECT 'geolocation', count(*) FROM raw_geolocation
), built (source, silver, gold) AS (
    VALUES ('orders', 'orders', 'fact_orders'), ('order_items', 'items', 'fact_items'),
           ('customers', 'customers', 'dim_customers'), ('products', 'products', 'dim_products'),
           ('sellers', 'sellers', 'dim_sellers')
)
SELECT 'raw' AS layer, source AS table_name, row_count FROM sizes
UNION ALL SELECT 'silver', silver, row_count FROM built JOIN sizes USING (source)
UNION ALL SELECT 'gold', gold, row_count FROM built JOIN sizes USING (source)
