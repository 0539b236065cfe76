-- The stays with each label in its shown spelling, and the quantities that reports share.
-- A quotient is rounded exactly by cutting it one digit further with // and rounding that.
SELECT * REPLACE (
           min(diagnosis) OVER (PARTITION BY strip_accents(lower(diagnosis))) AS diagnosis,
           min(bed_occupancy) OVER (PARTITION BY strip_accents(lower(bed_occupancy)))
               AS bed_occupancy,
           min(test) OVER (PARTITION BY strip_accents(lower(test))) AS test,
           min(doctor) OVER (PARTITION BY strip_accents(lower(doctor))) AS doctor
       ),
       strip_accents(lower(stays.test)) AS test_key,
       year(admit_date) AS Years,
       strftime(admit_date, '%Y-%m') AS month,
       ['Winter', 'Summer', 'Monsoon', 'Autumn'][month(admit_date) % 12 // 3 + 1] AS season,
       discharge_date - admit_date AS days,
       followup_date - discharge_date AS gap,
       billing_amount::BIGINT - health_insurance_amount AS net
FROM stays
