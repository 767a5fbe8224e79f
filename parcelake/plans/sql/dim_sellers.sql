WITH zips AS (
    SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat,
           avg(geolocation_lng) AS lng
    FROM raw_geolocation GROUP BY zip
)
SELECT nullif(seller_id, '') AS seller_id, nullif(seller_city, '') AS seller_city,
       nullif(seller_state, '') AS seller_state, lat AS seller_lat, lng AS seller_lng,
       'Brazil' AS country
FROM raw_sellers LEFT JOIN zips ON zip = seller_zip_code_prefix
