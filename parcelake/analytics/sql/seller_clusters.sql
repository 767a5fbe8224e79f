WITH RECURSIVE zips AS MATERIALIZED (
    SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat,
           avg(geolocation_lng) AS lng
    FROM raw_geolocation GROUP BY zip HAVING abs(lat) <= 90 AND abs(lng) <= 180
), sites AS (
    SELECT zips.*, min(seller_id) AS smallest
    FROM zips JOIN raw_sellers ON zip = seller_zip_code_prefix GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a.zip, b.zip AS other
    FROM sites a, sites b
    WHERE 2 * 6371 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ^ 2 + cos(radians(a.lat))
               * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ^ 2)) <= 15
), reached (origin, zip) AS (
    SELECT smallest, zip FROM sites
    UNION
    SELECT origin, other FROM reached JOIN links USING (zip)
), clusters AS (
    SELECT zip, min(origin) AS cluster_id FROM reached GROUP BY zip
)
SELECT seller_id, cluster_id,
       nullif(count(cluster_id) OVER (PARTITION BY cluster_id), 0) AS cluster_size
FROM (SELECT DISTINCT * FROM raw_sellers) LEFT JOIN clusters ON zip = seller_zip_code_prefix
