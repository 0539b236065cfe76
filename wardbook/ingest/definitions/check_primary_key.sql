SELECT patient_id, count(*) AS pending_rows, count(DISTINCT batch_id) AS batches,
       min(batch_id) AS first_batch_id,
       EXISTS (FROM stays s WHERE s.patient_id = p.patient_id) AS already_stored
FROM pending_stays p
GROUP BY patient_id
HAVING patient_id IS NULL OR count(*) > 1 OR patient_id IN (SELECT patient_id FROM stays)
