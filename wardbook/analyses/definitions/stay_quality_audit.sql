WITH findings AS (
    SELECT month,
           diagnosis IS NULL OR bed_occupancy IS NULL OR doctor IS NULL AS missing_label,
           discharge_date < admit_date AS negative_stay,
           followup_date < discharge_date AS followup_before_discharge,
           discharge_date IS NOT NULL AND billing_amount IS NULL AS unbilled,
           billing_amount < 0 OR health_insurance_amount < 0 AS negative_amount,
           health_insurance_amount > billing_amount AS over_insured,
           feedback < 1 OR feedback > 5 AS bad_feedback,
           missing_label OR negative_stay OR followup_before_discharge OR unbilled
               OR negative_amount OR over_insured OR bad_feedback AS flagged
    FROM ${_shown_stays}
)
SELECT month, count(*) AS patients, count(nullif(COLUMNS(* EXCLUDE (month)), false))
FROM findings GROUP BY month
