WITH children (relation, key, found) AS (
    SELECT 'items_orders', order_id, order_id IN (SELECT order_id FROM raw_orders)
    FROM raw_order_items
    UNION ALL
    SELECT 'orders_items', order_id, order_id IN (SELECT order_id FROM raw_order_items)
    FROM raw_orders
    UNION ALL
    SELECT 'items_products', product_id, product_id IN (SELECT product_id FROM raw_products)
    FROM raw_order_items
    UNION ALL
    SELECT 'items_sellers', seller_id, seller_id IN (SELECT seller_id FROM raw_sellers)
    FROM raw_order_items
    UNION ALL
    SELECT 'orders_customers', customer_id, customer_id IN (SELECT customer_id FROM raw_customers)
    FROM raw_orders
    UNION ALL
    SELECT 'sellers_geolocation', seller_zip_code_prefix::VARCHAR,
           seller_zip_code_prefix IN (SELECT geolocation_zip_code_prefix FROM raw_geolocation)
    FROM raw_sellers
    UNION ALL
    SELECT 'customers_geolocation', customer_zip_code_prefix::VARCHAR,
           customer_zip_code_prefix IN (SELECT geolocation_zip_code_prefix FROM raw_geolocation)
    FROM raw_customers
), relations (name) AS (
    VALUES ('items_orders'), ('orders_items'), ('items_products'), ('items_sellers'),
           ('orders_customers'), ('sellers_geolocation'), ('customers_geolocation')
)
SELECT name AS relation, count(children.relation) AS child_rows,
       child_rows - count(key) AS null_keys, count(key) FILTER (found IS NOT TRUE) AS orphan_rows,
       count(DISTINCT key) FILTER (found IS NOT TRUE) AS orphan_keys
FROM relations LEFT JOIN children ON children.relation = name
GROUP BY name
