SELECT * EXCLUDE (origin, part_id, row_id, malformed, faulty)
FROM ${_typed_rows}
WHERE origin = 'file' AND part_id IN (SELECT file_id FROM ${_file_turns} WHERE status = 'loaded')
