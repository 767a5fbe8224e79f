SELECT seller_id, seller_city, seller_state, avg(geolocation_lat) AS seller_lat,
       avg(geolocation_lng) AS seller_lng, 'Brazil' AS country,
       count(geolocation_zip_code_prefix) AS point_count
FROM (SELECT DISTINCT * FROM raw_sellers)
LEFT JOIN raw_geolocation ON geolocation_zip_code_prefix = seller_zip_code_prefix
GROUP BY ALL
