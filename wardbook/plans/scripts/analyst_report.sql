-- The analyst's standing report: eighteen results over the table `stays`, in Spark SQL.
--
-- The stays are read three times, into three small working tables, and every result is taken
-- from those. In the working tables each label already has the spelling that reports show.

-- The exact quotient in units of 1/scale, with halves going away from zero.
CREATE OR REPLACE TEMPORARY FUNCTION exact_ratio(n DECIMAL(28, 0), d DECIMAL(28, 0), scale INT)
RETURNS DOUBLE
RETURN bigint(sign(n) * sign(d))
       * ((2 * scale * abs(n) + abs(d)) DIV nullif(2 * abs(d), 0)) / scale;

DROP TABLE IF EXISTS month_totals;
CREATE TABLE month_totals USING parquet AS
SELECT admitted_in, discharged_in, patients,
       min(bed_occupancy) OVER (PARTITION BY label_key(bed_occupancy)) AS bed_occupancy
FROM (
    SELECT trunc(admit_date, 'month') AS admitted_in,
           trunc(discharge_date, 'month') AS discharged_in,
           bed_occupancy,
           count(*) AS patients
    FROM stays
    GROUP BY ALL
);

CREATE OR REPLACE TEMPORARY VIEW measured_stays AS
SELECT *,
       bigint(year(admit_date)) AS Years,
       bigint(datediff(discharge_date, admit_date)) AS days,
       datediff(followup_date, discharge_date) AS gap,
       bigint(billing_amount) - health_insurance_amount AS net,
       if(abs(feedback) < double('inf'), round(double(feedback) * 10000), NULL) AS rating
FROM stays;

DROP TABLE IF EXISTS diagnosis_totals;
CREATE TABLE diagnosis_totals USING parquet AS
SELECT * EXCEPT (spelling),
       min(spelling) OVER (PARTITION BY label_key(spelling)) AS diagnosis,
       label_key(test) AS test_key
FROM (
    SELECT Years, diagnosis AS spelling, test,
           count(*) AS patients, count(followup_date) AS followed_up,
           sum(days) AS days, count(days) AS timed, max(days) AS longest,
           sum(billing_amount) AS billed, count(billing_amount) AS bills,
           sum(health_insurance_amount) AS insured, sum(net) AS net, count(net) AS nets,
           sum(gap) AS gap_days, count(gap) AS gaps,
           count_if(gap < 30) AS early, count_if(gap > 30) AS late
    FROM measured_stays
    GROUP BY ALL
);

DROP TABLE IF EXISTS doctor_totals;
CREATE TABLE doctor_totals USING parquet AS
SELECT * EXCEPT (spelling, praised_for),
       min(spelling) OVER (PARTITION BY label_key(spelling)) AS doctor,
       label_key(praised_for) AS diagnosis_key
FROM (
    SELECT Years, doctor AS spelling, if(feedback = 5, diagnosis, NULL) AS praised_for,
           count(*) AS patients, count_if(feedback = 5) AS praises,
           sum(rating) AS rating, count(rating) AS ratings,
           sum(days) AS days, count(days) AS timed, min(days) AS shortest, max(days) AS longest
    FROM measured_stays
    GROUP BY ALL
);

CREATE OR REPLACE TEMPORARY VIEW standard_tests AS
SELECT Years, diagnosis, patients,
       if(test_key = 'blood test', patients, 0) AS blood,
       if(test_key = 'mri', patients, 0) AS mri,
       if(test_key = 'ct scan', patients, 0) AS ct,
       if(test_key = 'x-ray', patients, 0) AS xray,
       if(test_key = 'ultrasound', patients, 0) AS ultrasound
FROM diagnosis_totals;

-- result: monthly_admissions
SELECT date_format(admitted_in, 'yyyy-MM') AS month, sum(patients) AS monthly_patient_admissions
FROM month_totals GROUP BY ALL ORDER BY month;

-- result: top_diagnoses
SELECT diagnosis, sum(if(diagnosis IS NULL, 0, patients)) AS diagnosis_count
FROM diagnosis_totals GROUP BY ALL ORDER BY diagnosis_count DESC, diagnosis LIMIT 5;

-- Where the month or the bed type is unknown, admissions and discharges stay in separate rows.
DROP TABLE IF EXISTS bed_occupancy_analysis;
CREATE TABLE bed_occupancy_analysis USING parquet AS
SELECT date_format(moved_in, 'yyyy-MM') AS month, bed_occupancy,
       sum(if(side = 'admitted_in', patients, 0)) AS total_monthly_admissions,
       sum(if(side = 'discharged_in', patients, 0)) AS total_monthly_discharges
FROM month_totals UNPIVOT INCLUDE NULLS (moved_in FOR side IN (admitted_in, discharged_in))
GROUP BY moved_in, bed_occupancy, if(moved_in IS NULL OR bed_occupancy IS NULL, side, NULL);

-- result: bed_occupancy
SELECT * FROM bed_occupancy_analysis ORDER BY month, bed_occupancy, total_monthly_discharges;

-- result: length_of_stay
SELECT diagnosis, exact_ratio(sum(days), sum(timed), 100) AS avg_stay, max(longest) AS max_stay
FROM diagnosis_totals GROUP BY diagnosis;

-- result: average_stay
SELECT diagnosis, exact_ratio(sum(days), sum(timed), 100) AS avg_stay
FROM diagnosis_totals GROUP BY diagnosis;

-- result: seasonal_admissions
-- Seasons are quarters that start one month early, in December.
SELECT bigint(year(admitted_in)) AS Years,
       elt(quarter(add_months(admitted_in, 1)), 'Winter', 'Summer', 'Monsoon', 'Autumn') AS season,
       sum(patients) AS Seasonal_Admissions
FROM month_totals GROUP BY ALL;

-- result: distinct_tests
SELECT min(test) AS test FROM diagnosis_totals GROUP BY test_key;

-- result: tests_by_diagnosis
SELECT diagnosis, sum(blood) AS BLOOD_TEST, sum(mri) AS MRI, sum(ct) AS CT_SCAN,
       sum(xray) AS X_RAY, sum(ultrasound) AS ULTRASOUND, sum(patients) AS Total_tests
FROM standard_tests GROUP BY ALL ORDER BY Total_tests DESC, diagnosis;

-- result: billing_by_diagnosis
SELECT Years, diagnosis, sum(billed) AS Total_billing, sum(patients) AS Number_of_visits,
       exact_ratio(sum(billed), sum(bills), 100) AS Average_billing_per_visit
FROM diagnosis_totals GROUP BY Years, diagnosis
ORDER BY Average_billing_per_visit DESC, Years, diagnosis;

-- result: insurance_coverage
SELECT diagnosis, sum(billed) AS Total_billing_amount, sum(insured) AS Total_insurance_covered,
       sum(patients) AS Number_of_patients,
       exact_ratio(sum(insured) * 100BD, sum(billed), 100) AS Coverage_percentage
FROM diagnosis_totals GROUP BY diagnosis ORDER BY Coverage_percentage DESC, diagnosis;

-- result: top_rated_doctors
SELECT doctor,
       if(count(shown) > 0,
          array_join(sort_array(collect_set(struct(diagnosis_key, shown))).shown, ','),
          NULL) AS diagnosis,
       5D AS feedback,
       sum(praises) AS number_of_ratings
FROM doctor_totals
LEFT JOIN (
    SELECT DISTINCT label_key(diagnosis) AS diagnosis_key, diagnosis AS shown FROM diagnosis_totals
) USING (diagnosis_key)
WHERE praises > 0
GROUP BY doctor ORDER BY number_of_ratings DESC, doctor;

-- result: test_counts
SELECT min(test) AS test, sum(patients) AS test_count
FROM diagnosis_totals GROUP BY test_key ORDER BY test_count DESC, test;

-- result: followup_compliance
SELECT diagnosis, followup_status, sum(with_status) AS Patient_count
FROM diagnosis_totals
LATERAL VIEW stack(2, 'Followup present', followed_up, 'No Followup', patients - followed_up)
    AS followup_status, with_status
WHERE with_status > 0
GROUP BY ALL;

-- result: doctor_workload
-- patient_id is the table's key, so stays and distinct patients are the same number.
SELECT Years, doctor, sum(patients) AS Patients_attended,
       coalesce(exact_ratio(try_cast(sum(rating) AS BIGINT), sum(ratings) * 10000, 100),
                try_divide(sum(rating), sum(ratings) * 10000)) AS Average_feedback
FROM doctor_totals GROUP BY Years, doctor ORDER BY Years, Patients_attended DESC, doctor;

-- result: followup_timeline
SELECT diagnosis, exact_ratio(sum(gap_days), sum(gaps), 100) AS avg_followup_delay,
       sum(gaps) AS Total_Followups, sum(late) AS Late_Followups,
       exact_ratio(sum(early) * 100, sum(gaps), 100) AS Early_Followup_Percantage,
       exact_ratio(sum(late) * 100, sum(gaps), 100) AS Late_Followup_Percantage
FROM diagnosis_totals WHERE gaps > 0
GROUP BY diagnosis ORDER BY Late_Followup_Percantage DESC, diagnosis;

-- result: lab_supply_by_year
SELECT Years, sum(blood) AS BLOOD_TEST, sum(mri) AS MRI, sum(ct) AS CT_SCAN,
       sum(xray) AS X_RAY, sum(ultrasound) AS ULTRASOUND, sum(patients) AS Number_of_tests
FROM standard_tests GROUP BY ALL;

-- result: doctor_recovery_time
SELECT doctor, sum(patients) AS Total_patients, min(shortest) AS min_recovery_days,
       exact_ratio(sum(days), sum(timed), 100) AS avg_recovery_days,
       max(longest) AS max_recovery_days
FROM doctor_totals GROUP BY doctor ORDER BY avg_recovery_days DESC, doctor;

-- result: net_revenue
SELECT Years, sum(patients) AS Total_patients, sum(net) AS Net_Revenue,
       exact_ratio(sum(net), sum(nets), 10000) AS Avg_Revenue_Per_Patient
FROM diagnosis_totals GROUP BY Years ORDER BY Years;
