WITH lines AS (
    SELECT *, coalesce(TRY_CAST(price::VARCHAR AS DECIMAL(18, 2)), 0) AS goods,
           coalesce(TRY_CAST(freight_value::VARCHAR AS DECIMAL(18, 2)), 0) AS charge
    FROM (SELECT DISTINCT * FROM raw_orders)
    LEFT JOIN (SELECT DISTINCT * FROM raw_order_items) USING (order_id)
)
SELECT order_id, order_purchase_timestamp::DATE AS purchase_date,
       count(order_item_id) AS line_count, count(DISTINCT product_id) AS product_count,
       count(DISTINCT seller_id) AS seller_count, sum(goods)::DECIMAL(18, 2) AS goods_value,
       sum(charge)::DECIMAL(18, 2) AS freight, sum(goods + charge)::DECIMAL(18, 2) AS total_value
FROM lines GROUP BY ALL
