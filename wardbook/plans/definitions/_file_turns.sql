-- Every export with its status. The files take their turns one by one.
WITH RECURSIVE records AS MATERIALIZED (
    SELECT part_id AS file_id, row_id, malformed, faulty, patient_id
    FROM ${_typed_rows} WHERE origin = 'file'
), files AS MATERIALIZED (
    SELECT file_id, row_number() OVER (ORDER BY file_id) AS turn, count(row_id) AS records,
           CASE WHEN NOT header_ok THEN 'bad_header'
                WHEN bool_or(malformed) THEN 'bad_line'
                WHEN bool_or(faulty) THEN 'bad_value'
                WHEN count(DISTINCT patient_id) < count(row_id) THEN 'bad_key'
           END AS fault,
           list(patient_id) AS ids
    FROM ${check_csv_headers} LEFT JOIN records USING (file_id)
    GROUP BY file_id, header_ok
), turns(turn, loaded, held) AS (
    SELECT 0::BIGINT, false, []::BIGINT[]
    UNION ALL
    SELECT files.turn, fault IS NULL AND NOT list_has_any(held, ids) AS fits,
           if(fits, held || ids, held)
    FROM turns JOIN files ON files.turn = turns.turn + 1
)
SELECT file_id, records, coalesce(fault, if(loaded, 'loaded', 'bad_key')) AS status
FROM files JOIN turns USING (turn)
