WITH texts AS (
    SELECT 'raw_orders' AS table_name, COLUMNS(*)::VARCHAR FROM raw_orders
    UNION ALL BY NAME
    SELECT 'raw_order_items' AS table_name, COLUMNS(*)::VARCHAR FROM raw_order_items
    UNION ALL BY NAME
    SELECT 'raw_customers' AS table_name, COLUMNS(*)::VARCHAR FROM raw_customers
    UNION ALL BY NAME
    SELECT 'raw_products' AS table_name, COLUMNS(*)::VARCHAR FROM raw_products
    UNION ALL BY NAME
    SELECT 'raw_sellers' AS table_name, COLUMNS(*)::VARCHAR FROM raw_sellers
    UNION ALL BY NAME
    SELECT 'raw_geolocation' AS table_name, COLUMNS(*)::VARCHAR FROM raw_geolocation
), cells AS (
    UNPIVOT texts ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE text
), counts AS (
    SELECT table_name, column_name, data_type, count(text) AS n,
           if(data_type = 'DOUBLE' AND text = '-0.0', '0.0', text) AS held
    FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
    WHERE starts_with(table_name, 'raw_')
    GROUP BY ALL
), sizes AS (
    SELECT table_name, count(*) AS size FROM texts GROUP BY table_name
)
SELECT table_name, column_name, coalesce(size, 0) AS row_count,
       (row_count - sum(n))::BIGINT AS null_count, count(held) AS distinct_count,
       max(n) AS top_count, max(length(held)::INT) FILTER (data_type = 'VARCHAR') AS max_length
FROM counts LEFT JOIN sizes USING (table_name)
GROUP BY table_name, column_name, size
