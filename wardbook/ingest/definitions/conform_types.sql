SELECT row_id, column_name, text AS cell_text, problem
FROM ${_raw_cells} WHERE origin = 'sheet' AND problem <> 'malformed_date'
