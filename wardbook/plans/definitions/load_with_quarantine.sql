SELECT * EXCLUDE (origin, part_id, row_id, malformed, faulty), row_id
FROM ${_typed_rows}
WHERE origin = 'sheet' AND NOT faulty AND patient_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY row_id) = 1
