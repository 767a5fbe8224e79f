WITH zips AS MATERIALIZED (
    SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat,
           avg(geolocation_lng) AS lng
    FROM raw_geolocation GROUP BY zip HAVING abs(lat) <= 90 AND abs(lng) <= 180
), cities AS (
    SELECT geolocation_city, geolocation_state, avg(geolocation_lat) AS lat,
           avg(geolocation_lng) AS lng
    FROM raw_geolocation GROUP BY ALL HAVING abs(lat) <= 90 AND abs(lng) <= 180
)
SELECT customer_id, customer_zip_code_prefix AS zip_code, customer_city AS city,
       customer_state AS state, coalesce(zips.lat, cities.lat) AS customer_lat,
       coalesce(zips.lng, cities.lng) AS customer_lng,
       CASE WHEN zips.lat IS NOT NULL THEN 'zip' WHEN cities.lat IS NOT NULL THEN 'city'
            ELSE 'none' END AS located_by
FROM (SELECT DISTINCT * FROM raw_customers)
LEFT JOIN zips ON zip = customer_zip_code_prefix
LEFT JOIN cities ON geolocation_city = customer_city AND geolocation_state = customer_state
