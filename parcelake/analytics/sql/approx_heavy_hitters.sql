SELECT kind, entity_id, count(*) AS line_estimate
FROM (SELECT 'seller' AS kind, seller_id AS entity_id FROM raw_order_items
      UNION ALL SELECT 'product', product_id FROM raw_order_items)
WHERE entity_id IS NOT NULL
GROUP BY kind, entity_id
HAVING line_estimate * 2000 >= (SELECT count(*) FROM raw_order_items)
