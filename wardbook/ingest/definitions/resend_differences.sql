SELECT batch_id, patient_id, array_to_string(changed, ',') AS changed_columns,
       len(changed) AS changed_count, billing_difference
FROM (
    SELECT batch_id, patient_id, p.billing_amount::BIGINT - s.billing_amount AS billing_difference,
           list_where(${_stay_columns}, [
               false,
               p.admit_date IS DISTINCT FROM s.admit_date,
               p.discharge_date IS DISTINCT FROM s.discharge_date,
               p.diagnosis IS DISTINCT FROM s.diagnosis,
               p.bed_occupancy IS DISTINCT FROM s.bed_occupancy,
               p.test IS DISTINCT FROM s.test,
               p.doctor IS DISTINCT FROM s.doctor,
               p.followup_date IS DISTINCT FROM s.followup_date,
               p.feedback IS DISTINCT FROM s.feedback,
               p.billing_amount IS DISTINCT FROM s.billing_amount,
               p.health_insurance_amount IS DISTINCT FROM s.health_insurance_amount
           ]) AS changed
    FROM pending_stays p JOIN stays s USING (patient_id)
)
