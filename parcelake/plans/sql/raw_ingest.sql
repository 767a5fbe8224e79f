SELECT file_path, arg_min(line_text, line_no) AS header, count(*) - 1 AS data_lines,
       sum(strlen(line_text))::BIGINT AS text_bytes
FROM inbox_lines
WHERE file_path LIKE '%.csv' AND file_path NOT LIKE '%/%'
GROUP BY file_path
