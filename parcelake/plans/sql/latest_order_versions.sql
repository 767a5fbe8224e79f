SELECT * EXCLUDE (update_id, updated_at, exported_at), update_id, updated_at,
       count(*) OVER (PARTITION BY order_id) AS versions
FROM (SELECT DISTINCT * FROM order_updates)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) = 1
