WITH lines AS (
    SELECT customer_unique_id, order_id, order_purchase_timestamp::DATE AS purchased,
           coalesce(TRY_CAST(price::VARCHAR AS DECIMAL(18, 2)), 0) AS goods,
           coalesce(TRY_CAST(freight_value::VARCHAR AS DECIMAL(18, 2)), 0) AS charge
    FROM (SELECT DISTINCT * FROM raw_orders)
    LEFT JOIN (SELECT DISTINCT * FROM raw_customers) USING (customer_id)
    LEFT JOIN (SELECT DISTINCT * FROM raw_order_items) USING (order_id)
    WHERE customer_unique_id IS NOT NULL AND purchased IS NOT NULL
), buyers AS (
    SELECT customer_unique_id, (max(max(purchased)) OVER () - max(purchased))::INT AS recency_days,
           count(DISTINCT order_id) AS order_count, sum(goods + charge)::DECIMAL(18, 2) AS spend,
           count(*) OVER () AS n
    FROM lines GROUP BY customer_unique_id
)
SELECT * EXCLUDE (n),
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n)::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // n)::INT AS m_score
FROM buyers
