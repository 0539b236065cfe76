WITH meant AS (
    SELECT map(list([column_name, label]), list(suggestion)) AS meant FROM ${label_corrections}
), mended AS (
    SELECT patient_id, admit_date, discharge_date,
           coalesce(meant[['diagnosis', diagnosis]], diagnosis) AS diagnosis,
           coalesce(meant[['bed_occupancy', bed_occupancy]], bed_occupancy) AS bed_occupancy,
           coalesce(meant[['test', test]], test) AS test,
           coalesce(meant[['doctor', doctor]], doctor) AS doctor,
           followup_date, feedback, billing_amount, health_insurance_amount
    FROM ${_shown_stays}, meant
    WHERE (days < 0 OR gap < 0 OR net < 0 OR billing_amount < 0 OR health_insurance_amount < 0
           OR feedback NOT BETWEEN 1 AND 5) IS NOT TRUE
)
FROM mended
QUALIFY patient_id = min(patient_id) OVER (
        PARTITION BY admit_date, discharge_date, diagnosis, doctor, billing_amount
    )
    OR (admit_date || diagnosis || discharge_date || doctor || billing_amount) IS NULL
