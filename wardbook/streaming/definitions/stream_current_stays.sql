SELECT patient_id, * EXCLUDE (patient_id, change_type, received_at)
FROM stay_changes
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_type <> 'void'
