SELECT * REPLACE (order_purchase_timestamp::DATE AS order_purchase_timestamp) FROM order_updates
