WITH evidence AS (
    SELECT patient_id, changed_at, unnest([
               if(s.patient_id IS NULL, 'admit', NULL),
               if(s.discharge_date IS NULL AND c.discharge_date IS NOT NULL, 'discharge', NULL),
               if(s.billing_amount IS NULL AND c.billing_amount IS NOT NULL, 'bill', NULL),
               if(s.followup_date IS NULL AND c.followup_date IS NOT NULL, 'followup', NULL)
           ]) AS change_type
    FROM stay_changes c LEFT JOIN stays s USING (patient_id)
)
SELECT patient_id, change_type AS lost_type, min(changed_at) AS noticed_at
FROM evidence ANTI JOIN stay_changes USING (patient_id, change_type)
WHERE change_type IS NOT NULL
GROUP BY ALL
