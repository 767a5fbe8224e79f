WITH zips AS (
    SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat,
           avg(geolocation_lng) AS lng
    FROM raw_geolocation GROUP BY zip
), lines AS (
    SELECT *, row_number() OVER (PARTITION BY seller_id) = 1 AS is_first,
           coalesce(TRY_CAST(price::VARCHAR AS DECIMAL(18, 2)), 0) AS goods,
           coalesce(TRY_CAST(freight_value::VARCHAR AS DECIMAL(18, 2)), 0) AS charge
    FROM (SELECT DISTINCT * FROM raw_order_items)
    LEFT JOIN (SELECT DISTINCT * FROM raw_sellers) USING (seller_id)
    LEFT JOIN zips ON zip = seller_zip_code_prefix
)
SELECT seller_state, seller_city, count(DISTINCT seller_id) AS seller_count, count(*) AS line_count,
       sum(goods)::DECIMAL(18, 2) AS revenue, sum(charge)::DECIMAL(18, 2) AS freight,
       avg(lat) FILTER (is_first) AS lat, avg(lng) FILTER (is_first) AS lng
FROM lines GROUP BY seller_state, seller_city
