SELECT part_id AS file_id, row_id AS line_no, * EXCLUDE (part_id, row_id, malformed), malformed
FROM (SELECT part_id, row_id, malformed, column_name, text FROM ${_raw_cells} WHERE origin = 'file')
PIVOT (max(text) FOR column_name IN (
    'patient_id', 'admit_date', 'discharge_date', 'diagnosis', 'bed_occupancy', 'test', 'doctor',
    'followup_date', 'feedback', 'billing_amount', 'health_insurance_amount'
))
