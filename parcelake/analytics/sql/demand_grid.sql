WITH zips AS MATERIALIZED (
    SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat,
           avg(geolocation_lng) AS lng
    FROM raw_geolocation GROUP BY zip HAVING abs(lat) <= 90 AND abs(lng) <= 180
), lines AS (
    SELECT *, coalesce(TRY_CAST(price::VARCHAR AS DECIMAL(18, 2)), 0) AS goods
    FROM (SELECT DISTINCT * FROM raw_orders)
    LEFT JOIN (SELECT DISTINCT * FROM raw_customers) USING (customer_id)
    LEFT JOIN (SELECT DISTINCT * FROM raw_order_items) USING (order_id)
    LEFT JOIN zips ON zip = customer_zip_code_prefix
)
SELECT floor(2 * lat)::INT AS cell_row, floor(2 * lng)::INT AS cell_column,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_unique_id) AS buyer_count,
       sum(goods)::DECIMAL(18, 2) AS revenue
FROM lines GROUP BY ALL
