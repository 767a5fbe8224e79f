WITH zips AS MATERIALIZED (
    SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat,
           avg(geolocation_lng) AS lng
    FROM raw_geolocation GROUP BY zip HAVING abs(lat) <= 90 AND abs(lng) <= 180
), lines AS (
    SELECT order_id, seller_id, seller_zip_code_prefix AS seller_zip,
           customer_zip_code_prefix AS customer_zip,
           2 * 6371 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ^ 2 + cos(radians(a.lat))
               * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ^ 2)) AS distance_km
    FROM (SELECT DISTINCT * FROM raw_order_items)
    LEFT JOIN (SELECT DISTINCT * FROM raw_sellers) USING (seller_id)
    LEFT JOIN (SELECT DISTINCT * FROM raw_orders) USING (order_id)
    LEFT JOIN (SELECT DISTINCT * FROM raw_customers) USING (customer_id)
    LEFT JOIN zips a ON a.zip = seller_zip_code_prefix
    LEFT JOIN zips b ON b.zip = customer_zip_code_prefix
)
SELECT order_id, seller_id, count(*) AS line_count, seller_zip, customer_zip, distance_km
FROM lines WHERE seller_id IS NOT NULL GROUP BY ALL
