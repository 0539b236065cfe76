-- Every cell of the raw sheets and of the exports' records, with its readings and its problem.
WITH records AS (
    SELECT file_id, line_no, fields, names, coalesce(len(fields) > len(names), true) AS malformed,
           unnest(${_stay_columns}) AS column_name
    FROM ${_split_lines} JOIN ${_header_names} USING (file_id)
    WHERE NOT is_header AND line <> ''
), cells AS (
    SELECT 'sheet' AS origin, sheet_id AS part_id, row_id, false AS malformed, column_name, cell
    FROM staged_rows
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, sheet_id))))
    UNION ALL
    SELECT 'file', file_id, line_no, malformed, column_name,
           if(malformed, NULL, fields[list_position(names, column_name)])
    FROM records
), readings AS (
    SELECT *,
           regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?') AS is_number,
           if(is_number, try_cast(split_part(text, '.', 1) AS HUGEINT), NULL)
               + if(split_part(text, '.', 2) >= '5', if(text[1] = '-', -1, 1), 0) AS whole,
           if(is_number, try_cast(text AS FLOAT), NULL) AS rating,
           CASE WHEN regexp_matches(text, '^0000|0000$') THEN NULL
                WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN try_strptime(text, '%Y-%m-%d')
                WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}')
                    THEN try_strptime(text, '%m/%d/%Y')
           END::DATE AS day
    FROM (SELECT *, if(list_contains(${_missing_tokens}, cell), NULL, cell) AS text FROM cells)
)
SELECT *,
       CASE WHEN text IS NULL OR column_name = 'followup_date' THEN NULL
            WHEN column_name LIKE '%date' THEN if(day IS NULL, 'malformed_date', NULL)
            WHEN column_name IN ('diagnosis', 'test', 'doctor')
                THEN if(length(text) > 50, 'too_long', NULL)
            WHEN column_name = 'bed_occupancy' THEN if(length(text) > 20, 'too_long', NULL)
            WHEN NOT is_number THEN 'not_a_number'
            WHEN column_name = 'feedback' THEN if(isfinite(rating), NULL, 'out_of_range')
            WHEN column_name = 'patient_id'
                THEN if(try_cast(whole AS BIGINT) IS NULL, 'out_of_range', NULL)
            WHEN try_cast(whole AS INT) IS NULL THEN 'out_of_range'
       END AS problem
FROM readings
