SELECT file_id, [replace(lower(field), ' ', '_') FOR field IN fields] AS names
FROM ${_split_lines} WHERE is_header
