SELECT patient_id, count(change_id) OVER history AS version,
       coalesce(change_type, 'stored') AS change_type,
       changed_at AS valid_from, lead(changed_at) OVER history AS valid_to,
       valid_to IS NULL AND change_type IS DISTINCT FROM 'void' AS is_current,
       * EXCLUDE (patient_id, change_id, change_type, changed_at, received_at)
FROM (FROM stays UNION BY NAME FROM stay_changes)
WINDOW history AS (PARTITION BY patient_id ORDER BY changed_at NULLS FIRST, change_id)
