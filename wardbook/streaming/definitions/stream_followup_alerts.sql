FROM (SELECT patient_id, min(changed_at) AS discharged_at,
             min(changed_at) + INTERVAL 720 HOURS AS due_at
      FROM stay_changes WHERE change_type = 'discharge' GROUP BY ALL) AS due
WHERE due_at < (SELECT max(changed_at) FROM stay_changes)
  AND NOT EXISTS (
      FROM stay_changes c
      WHERE c.patient_id = due.patient_id AND change_type IN ('followup', 'void')
        AND changed_at BETWEEN discharged_at AND due_at
  )
