WITH lines AS (
    SELECT *, [nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
               FOR f IN regexp_extract_all(line_text || ',', '((?:"[^"]*"|[^,])*),', 1)] AS fields
    FROM inbox_lines
    WHERE file_path SIMILAR TO 'order_items_[^/]*\.csv'
), records AS (
    SELECT file_path, fields, first(fields) OVER in_file AS names,
           '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$' AS number
    FROM lines
    WINDOW in_file AS (PARTITION BY file_path ORDER BY line_no)
    QUALIFY row_number() OVER in_file > 1 AND line_text <> ''
)
SELECT file_path, fields[list_position(names, 'order_id')] AS order_id,
       TRY_CAST(regexp_extract(fields[list_position(names, 'order_item_id')], '^[+-]?\d+$') AS INT)
           AS order_item_id,
       fields[list_position(names, 'product_id')] AS product_id,
       fields[list_position(names, 'seller_id')] AS seller_id,
       TRY_CAST(regexp_extract(fields[list_position(names, 'price')], number) AS DOUBLE) AS price,
       TRY_CAST(regexp_extract(fields[list_position(names, 'freight_value')], number) AS DOUBLE)
           AS freight_value
FROM records
