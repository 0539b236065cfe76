WITH dated AS (
    SELECT *, CASE test_key
        WHEN 'blood test' THEN 'Blood Test' WHEN 'mri' THEN 'MRI' WHEN 'ct scan' THEN 'CT SCAN'
        WHEN 'x-ray' THEN 'X-RAY' WHEN 'ultrasound' THEN 'Ultrasound'
    END AS standard_test
    FROM ${_shown_stays} WHERE Years IS NOT NULL
), items(panel, Years, item, figure, patients) AS (
    SELECT 'billing_by_diagnosis', Years, diagnosis, sum(billing_amount)::BIGINT, count(*)
    FROM dated GROUP BY ALL
    UNION ALL
    SELECT 'doctor_workload', Years, doctor, count(*), count(*) FROM dated GROUP BY ALL
    UNION ALL
    SELECT 'seasonal_admissions', Years, season, count(*), count(*) FROM dated GROUP BY ALL
    UNION ALL
    SELECT 'lab_supply_by_year', Years, standard_test, count(*), count(*) FROM dated GROUP BY ALL
)
SELECT panel, Years, extreme, item, figure, patients
FROM items, (VALUES ('highest', -1), ('lowest', 1)) ends(extreme, direction)
WHERE item IS NOT NULL AND figure IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY panel, Years, extreme ORDER BY direction * figure, item) = 1
