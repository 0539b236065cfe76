SELECT part_id AS sheet_id, column_name, count(*) AS total_rows, count(text) AS non_null,
       CASE WHEN count(text) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(text, '[+-]?[0-9]+')) THEN 'integer'
            WHEN bool_and(is_number) THEN 'decimal'
            ELSE 'text'
       END AS inferred_type
FROM ${_raw_cells} WHERE origin = 'sheet' GROUP BY 1, 2
