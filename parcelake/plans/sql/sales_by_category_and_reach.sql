-- Sales and lateness per category, within and across state borders. Reads the five gold tables,
-- which keep the repeated rows of the exports, so each is made distinct before it is joined.
SELECT coalesce(p.category_name, 'outros') AS category_name,
       CASE WHEN s.seller_state = c.state THEN 'same_state'
            WHEN s.seller_state <> c.state THEN 'other_state'
            ELSE 'unknown' END AS reach,
       count(*) AS line_count,
       CAST(sum(TRY_CAST(i.price AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS revenue,
       count(*) FILTER (WHERE o.delivery_delay_days > 0) AS late_lines
FROM (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price FROM fact_items) i
LEFT JOIN (SELECT DISTINCT product_id, category_name FROM dim_products) p USING (product_id)
LEFT JOIN (SELECT DISTINCT seller_id, seller_state FROM dim_sellers) s USING (seller_id)
LEFT JOIN (SELECT DISTINCT order_id, customer_id, delivery_delay_days FROM fact_orders) o
       USING (order_id)
LEFT JOIN (SELECT DISTINCT customer_id, state FROM dim_customers) c USING (customer_id)
GROUP BY 1, 2
