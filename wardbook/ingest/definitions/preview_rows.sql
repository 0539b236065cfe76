FROM stays ORDER BY patient_id LIMIT 6
