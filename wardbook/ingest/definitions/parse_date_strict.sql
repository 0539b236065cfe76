SELECT *, bool_or(admit_malformed OR discharge_malformed) OVER (PARTITION BY sheet_id)
              AS sheet_refused
FROM (
    SELECT row_id, part_id AS sheet_id,
           max(day) FILTER (column_name = 'admit_date') AS admit_date,
           max(day) FILTER (column_name = 'discharge_date') AS discharge_date,
           count(problem) FILTER (column_name = 'admit_date') > 0 AS admit_malformed,
           count(problem) FILTER (column_name = 'discharge_date') > 0 AS discharge_malformed
    FROM ${_raw_cells} WHERE origin = 'sheet' GROUP BY ALL
)
