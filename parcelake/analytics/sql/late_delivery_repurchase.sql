WITH orders AS (
    SELECT customer_unique_id AS buyer, order_id, order_purchase_timestamp AS purchased,
           order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS delay
    FROM (SELECT DISTINCT * FROM raw_orders)
    LEFT JOIN (SELECT DISTINCT * FROM raw_customers) USING (customer_id)
    WHERE buyer IS NOT NULL AND purchased IS NOT NULL
), firsts AS (
    SELECT *, EXISTS (FROM orders later
                      WHERE later.buyer = o.buyer
                        AND later.purchased::DATE - o.purchased::DATE BETWEEN 1 AND 180) AS returned
    FROM orders o
    QUALIFY row_number() OVER (PARTITION BY buyer ORDER BY purchased, order_id) = 1
)
SELECT date_trunc('month', purchased)::DATE AS cohort_month,
       CASE WHEN delay IS NULL THEN 'unknown' WHEN delay > 0 THEN 'late' ELSE 'on_time' END
           AS first_delivery,
       count(*) AS buyer_count, count(*) FILTER (returned) AS returned_count,
       avg(returned::INT) AS returned_share
FROM firsts GROUP BY ALL
