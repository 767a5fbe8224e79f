WITH lines AS (
    SELECT DISTINCT order_id, order_item_id, product_id,
           TRY_CAST(price::VARCHAR AS DECIMAL(18, 2)) AS price
    FROM raw_order_items
), medians AS (
    SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS usual_price
    FROM lines WHERE price > 0 GROUP BY product_id
)
SELECT order_id, order_item_id, product_id, price, usual_price,
       CASE WHEN price <= 0 THEN 'not_positive' WHEN price > 5 * usual_price THEN 'high'
            WHEN 5 * price < usual_price THEN 'low' END AS reason
FROM lines LEFT JOIN medians USING (product_id)
WHERE reason IS NOT NULL
