WITH lines AS (
    SELECT *, [nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
               FOR f IN regexp_extract_all(line_text || ',', '((?:"[^"]*"|[^,])*),', 1)] AS fields
    FROM inbox_lines
    WHERE file_path LIKE '%.csv' AND file_path NOT LIKE '%/%'
), records AS (
    SELECT *, first(fields) OVER in_file AS names
    FROM lines
    WINDOW in_file AS (PARTITION BY file_path ORDER BY line_no)
    QUALIFY row_number() OVER in_file > 1 AND line_text <> ''
), cells AS (
    SELECT file_path, line_no, line_text, generate_subscripts(fields, 1) AS position,
           unnest(names) AS name, unnest(fields) AS text
    FROM records WHERE len(fields) = len(names)
), judged AS (
    SELECT *, CASE
        WHEN name SIMILAR TO '.*_(timestamp|at|date)'
             AND (len(text) <> 19 OR TRY_CAST(text AS TIMESTAMP)::VARCHAR IS DISTINCT FROM text)
            THEN 'bad_time'
        WHEN name SIMILAR TO 'price|freight_value|.*_(lat|lng)'
             AND text NOT SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
            THEN 'bad_number'
        WHEN name SIMILAR TO 'order_item_id|.*_(prefix|length|qty|g|cm)'
             AND (text NOT SIMILAR TO '[+-]?\d+' OR TRY_CAST(text AS INT) IS NULL)
            THEN 'bad_integer' END AS fault
    FROM cells WHERE text IS NOT NULL
)
SELECT file_path, line_no, arg_min(fault, position) AS reason,
       arg_min(name, position) AS column_name, line_text
FROM judged WHERE fault IS NOT NULL GROUP BY ALL
UNION ALL
SELECT file_path, line_no, 'field_count', NULL, line_text
FROM records WHERE len(fields) <> len(names)
