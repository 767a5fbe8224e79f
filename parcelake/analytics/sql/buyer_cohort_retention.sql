WITH visits AS (
    SELECT customer_unique_id AS buyer,
           date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
           min(purchase_month) OVER (PARTITION BY buyer) AS cohort_month
    FROM (SELECT DISTINCT * FROM raw_orders)
    LEFT JOIN (SELECT DISTINCT * FROM raw_customers) USING (customer_id)
    WHERE buyer IS NOT NULL AND purchase_month IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT buyer) AS cohort_size FROM visits GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, purchase_month)::INT AS months_since,
       count(DISTINCT buyer) AS active_buyers, cohort_size, active_buyers / cohort_size AS retention
FROM visits JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
