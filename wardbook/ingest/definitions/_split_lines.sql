-- Every line's unquoted fields; null where its quoting is broken.
SELECT file_id, line_no, is_header, line,
       CASE WHEN line = '' THEN []
            WHEN regexp_full_match(',' || line, '(,"([^"]|"")*"|,[^",]*)+') THEN [
                if(field[2] = '"', replace(field[3:-2], '""', '"'), field[2:])
                FOR field IN regexp_extract_all(',' || line, ',"([^"]|"")*"|,[^",]*')
            ]
       END AS fields
FROM (
    SELECT file_id, line_no, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
           if(is_header AND line_text[1] = chr(65279), line_text[2:], line_text) AS line
    FROM export_lines
)
