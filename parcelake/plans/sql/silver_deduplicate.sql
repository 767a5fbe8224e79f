WITH copies (table_name, n) AS (
    SELECT 'raw_orders', count(*) FROM raw_orders whole GROUP BY whole
    UNION ALL SELECT 'raw_order_items', count(*) FROM raw_order_items whole GROUP BY whole
    UNION ALL SELECT 'raw_customers', count(*) FROM raw_customers whole GROUP BY whole
    UNION ALL SELECT 'raw_products', count(*) FROM raw_products whole GROUP BY whole
    UNION ALL SELECT 'raw_sellers', count(*) FROM raw_sellers whole GROUP BY whole
    UNION ALL SELECT 'raw_geolocation', count(*) FROM raw_geolocation whole GROUP BY whole
    UNION ALL SELECT unnest(['raw_orders', 'raw_order_items', 'raw_customers', 'raw_products',
                             'raw_sellers', 'raw_geolocation']), 0
)
SELECT table_name, sum(n)::BIGINT AS rows_in, count(*) FILTER (n > 0) AS rows_out,
       rows_in - rows_out AS rows_removed, count(*) FILTER (n > 1) AS repeated_rows
FROM copies GROUP BY table_name
