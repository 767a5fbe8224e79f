WITH exported AS (
    SELECT DISTINCT * REPLACE (order_purchase_timestamp::DATE AS order_purchase_timestamp)
    FROM raw_orders
), newest AS (
    SELECT * EXCLUDE (update_id, updated_at, exported_at)
             REPLACE (order_purchase_timestamp::DATE AS order_purchase_timestamp)
    FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) = 1
), corrected AS (
    FROM newest UNION ALL FROM exported ANTI JOIN newest USING (order_id)
), orders_in_month AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month, order_id,
           bool_or(NOT is_after) AS was_in, bool_or(is_after) AS is_in
    FROM (SELECT *, false AS is_after FROM exported UNION ALL SELECT *, true FROM corrected)
    GROUP BY ALL
), changed AS (
    SELECT order_id, true AS differs FROM (FROM corrected EXCEPT FROM exported)
)
SELECT purchase_month, count(*) FILTER (was_in) AS rows_before,
       count(*) FILTER (is_in) AS rows_after, count(*) FILTER (NOT was_in) AS rows_added,
       count(*) FILTER (NOT is_in) AS rows_removed,
       count(*) FILTER (was_in AND is_in AND differs) AS rows_changed,
       rows_added + rows_removed + rows_changed > 0 AS rewritten
FROM orders_in_month LEFT JOIN changed USING (order_id)
GROUP BY purchase_month
