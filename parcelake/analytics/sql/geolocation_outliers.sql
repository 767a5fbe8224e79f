WITH points AS (
    SELECT geolocation_zip_code_prefix AS zip_code, geolocation_lat AS lat, geolocation_lng AS lng,
           abs(lat) <= 90 AND abs(lng) <= 180 AS is_valid
    FROM raw_geolocation
    WHERE zip_code IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL
), centres AS (
    SELECT zip_code, list(lat ORDER BY lat)[(count(*) + 1) // 2] AS lat,
           list(lng ORDER BY lng)[(count(*) + 1) // 2] AS lng
    FROM points WHERE is_valid GROUP BY zip_code
), measured AS (
    SELECT a.*, CASE WHEN is_valid THEN
           2 * 6371 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ^ 2 + cos(radians(a.lat))
               * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ^ 2)) END AS distance_km
    FROM points a LEFT JOIN centres b USING (zip_code)
)
SELECT zip_code, lat, lng, if(is_valid, 'far', 'out_of_range') AS reason, distance_km,
       count(*) AS copies
FROM measured WHERE NOT is_valid OR distance_km > 100 GROUP BY ALL
