WITH forms(place, form, shape) AS (VALUES
    (1, 'yyyy-MM-dd', '\d{4}-\d\d-\d\d'),
    (2, 'yyyy-MM-dd HH:mm:ss', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'),
    (3, 'yyyy/M/d', '\d{4}/\d\d?/\d\d?'),
    (4, 'M/d/yyyy', '\d\d?/\d\d?/\d{4}'),
    (5, 'd/M/yyyy', '\d\d?/\d\d?/\d{4}'),
    (6, 'M/d/yyyy H:mm', '\d\d?/\d\d?/\d{4} \d\d?:\d\d'),
    (7, 'd/M/yyyy H:mm', '\d\d?/\d\d?/\d{4} \d\d?:\d\d'),
    (8, 'M-d-yyyy', '\d\d?-\d\d?-\d{4}'),
    (9, 'd-M-yyyy', '\d\d?-\d\d?-\d{4}'),
    (10, 'M.d.yyyy', '\d\d?\.\d\d?\.\d{4}'),
    (11, 'd.M.yyyy', '\d\d?\.\d\d?\.\d{4}')
), cells AS (
    SELECT sheet_id, row_id, column_name,
           if(list_contains(${_missing_tokens}, cell), NULL, cell) AS text
    FROM staged_rows
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (admit_date, discharge_date, followup_date))
), fits AS (
    SELECT sheet_id, row_id, column_name, place, form, try(CASE place
               WHEN 1 THEN strptime(text, '%Y-%m-%d')
               WHEN 2 THEN strptime(text, '%Y-%m-%d %H:%M:%S')
               WHEN 3 THEN strptime(text, '%Y/%m/%d')
               WHEN 4 THEN strptime(text, '%m/%d/%Y')
               WHEN 5 THEN strptime(text, '%d/%m/%Y')
               WHEN 6 THEN strptime(text, '%m/%d/%Y %H:%M')
               WHEN 7 THEN strptime(text, '%d/%m/%Y %H:%M')
               WHEN 8 THEN strptime(text, '%m-%d-%Y')
               WHEN 9 THEN strptime(text, '%d-%m-%Y')
               WHEN 10 THEN strptime(text, '%m.%d.%Y')
               WHEN 11 THEN strptime(text, '%d.%m.%Y')
           END)::DATE AS day
    FROM cells JOIN forms ON regexp_full_match(text, shape)
    WHERE year(day) >= 1
), decided AS (
    SELECT sheet_id, column_name, arg_min(form, (row_id, place)) AS form FROM fits GROUP BY ALL
)
SELECT sheet_id, column_name, form AS date_format, count(day) AS parsed,
       count(text) - count(day) AS unparsed, min(day) AS earliest, max(day) AS latest
FROM cells
LEFT JOIN decided USING (sheet_id, column_name)
LEFT JOIN fits USING (sheet_id, column_name, row_id, form)
GROUP BY ALL
