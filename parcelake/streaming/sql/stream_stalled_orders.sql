SELECT update_id, order_id, order_status, updated_at AS silent_since,
       lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at, update_id) AS resumed_at
FROM (SELECT DISTINCT * FROM order_updates)
QUALIFY coalesce(order_status, '') NOT IN ('delivered', 'canceled', 'unavailable')
    AND coalesce(resumed_at, max(updated_at) OVER ()) > updated_at + INTERVAL 168 HOURS
