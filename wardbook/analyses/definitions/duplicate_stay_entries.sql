SELECT patient_id, min(patient_id) OVER same AS first_patient_id, count(*) OVER same AS entries
FROM ${_shown_stays}
WHERE COLUMNS(['days', 'diagnosis', 'doctor', 'billing_amount']) IS NOT NULL
WINDOW same AS (PARTITION BY admit_date, discharge_date, diagnosis, doctor, billing_amount)
QUALIFY entries > 1
