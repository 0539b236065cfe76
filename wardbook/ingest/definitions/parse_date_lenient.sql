SELECT row_id, day AS followup_date,
       CASE WHEN day IS NOT NULL THEN 'parsed' WHEN text IS NULL THEN 'missing' ELSE 'coerced' END
           AS outcome
FROM ${_raw_cells} WHERE origin = 'sheet' AND column_name = 'followup_date'
