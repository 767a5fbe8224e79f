SELECT * REPLACE (coalesce(nullif(product_category_name, ''), 'outros') AS product_category_name)
FROM raw_products
