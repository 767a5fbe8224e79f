WITH zips AS MATERIALIZED (
    SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat,
           avg(geolocation_lng) AS lng
    FROM raw_geolocation GROUP BY zip HAVING abs(lat) <= 90 AND abs(lng) <= 180
), nearest AS (
    SELECT a.zip AS customer_zip_code_prefix, seller_id, b.zip AS seller_zip,
           2 * 6371 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ^ 2 + cos(radians(a.lat))
               * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ^ 2)) AS distance_km
    FROM zips a, zips b JOIN raw_sellers ON b.zip = seller_zip_code_prefix
    QUALIFY row_number() OVER (PARTITION BY a.zip ORDER BY distance_km, seller_id) = 1
)
SELECT DISTINCT customer_id, seller_id, seller_zip, distance_km
FROM raw_customers LEFT JOIN nearest USING (customer_zip_code_prefix)
