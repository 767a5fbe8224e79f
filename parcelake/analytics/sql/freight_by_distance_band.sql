WITH zips AS MATERIALIZED (
    SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat,
           avg(geolocation_lng) AS lng
    FROM raw_geolocation GROUP BY zip HAVING abs(lat) <= 90 AND abs(lng) <= 180
), lines AS (
    SELECT order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS delay,
           coalesce(TRY_CAST(freight_value::VARCHAR AS DECIMAL(18, 2)), 0) AS charge,
           2 * 6371 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ^ 2 + cos(radians(a.lat))
               * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ^ 2)) AS km
    FROM (SELECT DISTINCT * FROM raw_order_items)
    LEFT JOIN (SELECT DISTINCT * FROM raw_sellers) USING (seller_id)
    LEFT JOIN (SELECT DISTINCT * FROM raw_orders) USING (order_id)
    LEFT JOIN (SELECT DISTINCT * FROM raw_customers) USING (customer_id)
    LEFT JOIN zips a ON a.zip = seller_zip_code_prefix
    LEFT JOIN zips b ON b.zip = customer_zip_code_prefix
)
SELECT CASE WHEN km >= 2000 THEN 2000 WHEN km >= 1000 THEN 1000 WHEN km >= 500 THEN 500
            WHEN km >= 250 THEN 250 WHEN km >= 100 THEN 100 WHEN km >= 0 THEN 0 END AS band_from_km,
       count(*) AS line_count, sum(charge)::DECIMAL(18, 2) AS freight,
       avg((delay > 0)::INT) AS late_share
FROM lines GROUP BY ALL
