WITH changes AS (
    SELECT customer_unique_id, order_id, order_purchase_timestamp AS purchased,
           customer_zip_code_prefix AS zip_code,
           zip_code IS DISTINCT FROM lag(zip_code)
               OVER (PARTITION BY customer_unique_id ORDER BY purchased, order_id) AS is_new
    FROM (SELECT DISTINCT * FROM raw_orders)
    LEFT JOIN (SELECT DISTINCT * FROM raw_customers) USING (customer_id)
    WHERE customer_unique_id IS NOT NULL AND purchased IS NOT NULL AND zip_code IS NOT NULL
), numbered AS (
    SELECT *, sum(is_new::INT)
                  OVER (PARTITION BY customer_unique_id ORDER BY purchased, order_id)::INT
                  AS version_no
    FROM changes
)
SELECT customer_unique_id, version_no, zip_code, min(purchased) AS valid_from,
       lead(valid_from) OVER (PARTITION BY customer_unique_id ORDER BY version_no) AS valid_to,
       count(*) AS order_count
FROM numbered GROUP BY customer_unique_id, version_no, zip_code
