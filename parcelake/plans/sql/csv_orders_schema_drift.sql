WITH lines AS (
    SELECT *, [nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
               FOR f IN regexp_extract_all(line_text || ',', '((?:"[^"]*"|[^,])*),', 1)] AS fields
    FROM inbox_lines
    WHERE file_path SIMILAR TO 'orders_[^/]*\.csv'
), records AS (
    SELECT file_path, fields, first(fields) OVER in_file AS names,
           [if(len(f) = 19 AND TRY_CAST(f AS TIMESTAMP)::VARCHAR = f, f::TIMESTAMP, NULL)
            FOR f IN fields] AS times
    FROM lines
    WINDOW in_file AS (PARTITION BY file_path ORDER BY line_no)
    QUALIFY row_number() OVER in_file > 1 AND line_text <> ''
)
SELECT file_path, list_contains(names, 'order_purchase_timestamp') AS has_purchase_column,
       fields[list_position(names, 'order_id')] AS order_id,
       fields[list_position(names, 'customer_id')] AS customer_id,
       fields[list_position(names, 'order_status')] AS order_status,
       times[list_position(names, 'order_purchase_timestamp')]::DATE AS order_purchase_timestamp,
       times[list_position(names, 'order_approved_at')] AS order_approved_at,
       times[list_position(names, 'order_delivered_carrier_date')] AS order_delivered_carrier_date,
       times[list_position(names, 'order_delivered_customer_date')]
           AS order_delivered_customer_date,
       times[list_position(names, 'order_estimated_delivery_date')]
           AS order_estimated_delivery_date,
       fields[list_position(names, 'channel')] AS channel
FROM records
