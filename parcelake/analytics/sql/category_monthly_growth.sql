WITH lines AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS sold,
           coalesce(nullif(product_category_name, ''), 'outros') AS category_name,
           coalesce(TRY_CAST(price::VARCHAR AS DECIMAL(18, 2)), 0) AS goods
    FROM (SELECT DISTINCT * FROM raw_order_items)
    LEFT JOIN (SELECT DISTINCT * FROM raw_orders) USING (order_id)
    LEFT JOIN (SELECT DISTINCT * FROM raw_products) USING (product_id)
    WHERE sold IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(sold), max(sold), INTERVAL 1 MONTH))::DATE AS purchase_month
    FROM lines
), sums AS (
    SELECT category_name, purchase_month, sum(if(sold = purchase_month, goods, 0)) AS this_month,
           sum(if(sold <= purchase_month AND year(sold) = year(purchase_month), goods, 0))
               AS this_year,
           sum(goods) FILTER (sold = purchase_month - INTERVAL 1 MONTH) AS month_ago,
           sum(goods) FILTER (sold = purchase_month - INTERVAL 1 YEAR) AS year_ago
    FROM lines, calendar GROUP BY ALL
)
SELECT category_name, purchase_month, this_month::DECIMAL(18, 2) AS revenue,
       this_year::DECIMAL(18, 2) AS year_to_date,
       (this_month - month_ago)::DOUBLE / nullif(month_ago, 0)::DOUBLE AS month_growth,
       (this_month - year_ago)::DOUBLE / nullif(year_ago, 0)::DOUBLE AS year_growth
FROM sums
