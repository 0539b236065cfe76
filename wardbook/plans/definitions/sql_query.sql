SELECT patient_id, admit_date, diagnosis, test, doctor,
       followup_date - discharge_date AS followup_gap
FROM stays
WHERE year(admit_date) = 2023 AND strip_accents(lower(test)) IN ('ct scan', 'mri')
  AND followup_gap > 30
