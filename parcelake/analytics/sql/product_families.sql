WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, product_id FROM raw_order_items WHERE product_id IS NOT NULL
), links AS (
    SELECT a.product_id, b.product_id AS other
    FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL HAVING count(*) >= 3
), reached (origin, product_id) AS (
    SELECT DISTINCT product_id, product_id FROM members
    UNION
    SELECT origin, other FROM reached JOIN links USING (product_id) WHERE origin < other
)
SELECT product_id, min(origin) AS family_id, count(*) OVER (PARTITION BY family_id) AS family_size,
       (SELECT count(*) FROM links WHERE links.product_id = reached.product_id) AS link_count
FROM reached GROUP BY product_id
