WITH zips AS (
    SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat,
           avg(geolocation_lng) AS lng
    FROM raw_geolocation GROUP BY zip
)
SELECT customer_id, customer_unique_id, customer_zip_code_prefix AS zip_code, customer_city AS city,
       customer_state AS state, lat, lng
FROM raw_customers LEFT JOIN zips ON zip = customer_zip_code_prefix
