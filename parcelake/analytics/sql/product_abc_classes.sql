WITH products AS (
    SELECT product_id, sum(TRY_CAST(price::VARCHAR AS DECIMAL(18, 2)))::DECIMAL(18, 2) AS revenue
    FROM (SELECT DISTINCT * FROM raw_order_items)
    WHERE product_id IS NOT NULL GROUP BY product_id HAVING revenue > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS position, sum(revenue) OVER best_first AS so_far,
           sum(revenue) OVER () AS total
    FROM products
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, position, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - revenue) * 100 < total * 80 THEN 'A'
            WHEN (so_far - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
