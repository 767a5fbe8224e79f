WITH changes AS (
    SELECT *, row_number() OVER in_order = 1
              OR order_status IS DISTINCT FROM lag(order_status) OVER in_order AS is_new
    FROM (SELECT DISTINCT * FROM order_updates)
    WINDOW in_order AS (PARTITION BY order_id ORDER BY updated_at, update_id)
), numbered AS (
    SELECT *, sum(is_new::INT) OVER (PARTITION BY order_id ORDER BY updated_at, update_id)::INT
                  AS period_no
    FROM changes
)
SELECT order_id, period_no, order_status, min(updated_at) AS valid_from,
       lead(valid_from) OVER (PARTITION BY order_id ORDER BY period_no) AS valid_to,
       count(*) AS versions
FROM numbered GROUP BY order_id, period_no, order_status
