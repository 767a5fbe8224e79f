WITH zips AS (
    SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat,
           avg(geolocation_lng) AS lng
    FROM raw_geolocation GROUP BY zip
)
SELECT order_id, order_item_id, product_id, seller_id, price, freight_value, order_status,
       order_purchase_timestamp::DATE AS purchase_date,
       (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INT
           AS delivery_delay_days,
       customer_unique_id, customer_city, customer_state,
       coalesce(nullif(product_category_name, ''), 'outros') AS category_name,
       seller_city, seller_state, lat AS seller_lat, lng AS seller_lng
FROM (SELECT DISTINCT * FROM raw_order_items)
LEFT JOIN (SELECT DISTINCT * FROM raw_orders) USING (order_id)
LEFT JOIN (SELECT DISTINCT * FROM raw_customers) USING (customer_id)
LEFT JOIN (SELECT DISTINCT * FROM raw_products) USING (product_id)
LEFT JOIN (SELECT DISTINCT * FROM raw_sellers) USING (seller_id)
LEFT JOIN zips ON zip = seller_zip_code_prefix
