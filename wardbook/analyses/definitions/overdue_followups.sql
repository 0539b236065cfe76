SELECT patient_id, doctor, discharge_date, DATE '2025-03-31' - discharge_date - 30 AS days_overdue,
       row_number() OVER (PARTITION BY doctor ORDER BY discharge_date DESC, patient_id)
           AS call_order
FROM ${_shown_stays}
WHERE followup_date IS NULL AND DATE '2025-03-31' - discharge_date > 30
