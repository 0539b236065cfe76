SELECT * EXCLUDE (change_id, change_type, changed_at, received_at)
FROM (FROM stays UNION ALL BY NAME FROM stay_changes)
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_type IS DISTINCT FROM 'void'
