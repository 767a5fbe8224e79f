WITH zips AS MATERIALIZED (
    SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat,
           avg(geolocation_lng) AS lng
    FROM raw_geolocation GROUP BY zip HAVING abs(lat) <= 90 AND abs(lng) <= 180
), demand AS (
    SELECT zip AS zip_code, count(DISTINCT customer_id) AS customer_count
    FROM zips JOIN raw_customers ON zip = customer_zip_code_prefix GROUP BY zip
), distances AS (
    SELECT a.zip AS zip_code,
           2 * 6371 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ^ 2 + cos(radians(a.lat))
               * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ^ 2)) AS km
    FROM zips a, zips b JOIN (SELECT DISTINCT * FROM raw_sellers) ON b.zip = seller_zip_code_prefix
)
SELECT zip_code, customer_count, count(*) FILTER (km <= 25) AS sellers_25km,
       count(*) FILTER (km <= 100) AS sellers_100km
FROM demand LEFT JOIN distances USING (zip_code) GROUP BY ALL
