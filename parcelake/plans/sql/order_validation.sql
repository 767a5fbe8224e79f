WITH orders (order_id, customer_id, status, purchased, approved, handed, delivered, promised) AS (
    SELECT DISTINCT * FROM raw_orders
)
SELECT order_id, 'missing_customer' AS rule FROM orders WHERE customer_id IS NULL
UNION ALL SELECT order_id, 'missing_purchase' FROM orders WHERE purchased IS NULL
UNION ALL SELECT order_id, 'missing_estimate' FROM orders WHERE promised IS NULL
UNION ALL SELECT order_id, 'unknown_status' FROM orders
WHERE status IS NULL
   OR status NOT IN ('created', 'approved', 'shipped', 'delivered', 'canceled', 'unavailable')
UNION ALL SELECT order_id, 'delivered_without_date' FROM orders
WHERE status = 'delivered' AND delivered IS NULL
UNION ALL SELECT order_id, 'out_of_order' FROM orders
WHERE approved < purchased OR handed < purchased OR handed < approved
   OR delivered < purchased OR delivered < approved OR delivered < handed
