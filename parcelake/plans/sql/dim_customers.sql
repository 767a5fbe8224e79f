SELECT nullif(customer_id, '') AS customer_id, nullif(customer_unique_id, '') AS customer_unique_id,
       customer_zip_code_prefix AS zip_code, nullif(customer_city, '') AS city,
       nullif(customer_state, '') AS state
FROM raw_customers
