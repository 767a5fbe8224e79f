SELECT nullif(order_id, '') AS order_id, order_item_id, nullif(product_id, '') AS product_id,
       nullif(seller_id, '') AS seller_id, price, freight_value
FROM raw_order_items
