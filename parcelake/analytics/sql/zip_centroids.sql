SELECT geolocation_zip_code_prefix, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
FROM raw_geolocation GROUP BY ALL
