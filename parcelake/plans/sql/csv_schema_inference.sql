WITH lines AS (
    SELECT file_path, line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
           [nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(line_text || ',', '((?:"[^"]*"|[^,])*),', 1)] AS fields
    FROM inbox_lines
    WHERE file_path LIKE '%.csv' AND file_path NOT LIKE '%/%'
), cells AS (
    SELECT file_path, is_header, generate_subscripts(fields, 1)::INT AS position,
           unnest(fields) AS text
    FROM lines
), fits AS (
    SELECT file_path, position, count(*) AS filled,
           bool_and(text SIMILAR TO '[+-]?\d+' AND TRY_CAST(text AS INT) IS NOT NULL) AS ints,
           bool_and(text SIMILAR TO '[+-]?\d+' AND TRY_CAST(text AS BIGINT) IS NOT NULL) AS bigints,
           bool_and(text SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS doubles,
           bool_and(text SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
                    AND TRY_CAST(text AS TIMESTAMP)::VARCHAR IS NOT DISTINCT FROM text) AS times
    FROM cells WHERE NOT is_header AND text IS NOT NULL GROUP BY ALL
)
SELECT file_path, position, text AS column_name, coalesce(filled, 0) AS filled_values,
       CASE WHEN ints THEN 'int' WHEN bigints THEN 'bigint' WHEN doubles THEN 'double'
            WHEN times THEN 'timestamp' ELSE 'string' END AS inferred_type
FROM cells LEFT JOIN fits USING (file_path, position)
WHERE is_header
