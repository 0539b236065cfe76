WITH usual AS (
    SELECT strip_accents(lower(diagnosis)) AS diagnosis_key,
           strip_accents(lower(bed_occupancy)) AS bed_key, avg(billing_amount) AS usual_bill
    FROM stays WHERE billing_amount > 0 GROUP BY ALL HAVING count(*) >= 5
)
SELECT DISTINCT change_id, patient_id, billing_amount, usual_bill
FROM stay_changes
JOIN usual ON strip_accents(lower(diagnosis)) = diagnosis_key
          AND strip_accents(lower(bed_occupancy)) = bed_key
WHERE change_type = 'bill' AND billing_amount > 2 * usual_bill
