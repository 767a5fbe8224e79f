WITH customers AS (
    SELECT DISTINCT customer_id, customer_city,
           nullif(regexp_replace(regexp_replace(strip_accents(lower(customer_city)),
                                                '[[:space:]]+', ' ', 'g'), '^ | $', '', 'g'), '')
               AS city_key
    FROM raw_customers
), standards AS (
    SELECT city_key, first(customer_city ORDER BY n DESC, customer_city) AS city,
           count(*) AS spellings
    FROM (SELECT city_key, customer_city, count(*) AS n FROM customers GROUP BY ALL)
    GROUP BY city_key
)
SELECT customer_id, city_key, city, spellings FROM customers LEFT JOIN standards USING (city_key)
