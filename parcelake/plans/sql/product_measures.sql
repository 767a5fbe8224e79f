SELECT product_id, COLUMNS(* EXCLUDE (product_id, product_category_name))::DOUBLE FROM raw_products
