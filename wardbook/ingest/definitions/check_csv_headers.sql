WITH headers AS (
    SELECT file_id, coalesce(names, []) AS found, ${_stay_columns} AS expected
    FROM ${_header_names}
)
SELECT file_id, array_to_string(found, ',') AS column_names,
       array_to_string([n FOR n IN list_sort(expected) IF n NOT IN found], ',') AS missing_columns,
       array_to_string([n FOR n IN once IF n NOT IN expected], ',') AS unknown_columns,
       array_to_string([n FOR n IN once IF len([m FOR m IN found IF m = n]) > 1], ',')
           AS repeated_columns,
       len(found) = 11 AND list_has_all(found, expected) AS header_ok
FROM (SELECT *, list_sort(list_distinct(found)) AS once FROM headers)
