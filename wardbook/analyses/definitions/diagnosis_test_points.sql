SELECT diagnosis, tests, total_tests, diagnosis_m, tests_m,
       coalesce(diagnosis, 'None') || ' | ' || tests || ' | ' || total_tests AS label
FROM (
    SELECT diagnosis, diagnosis_m, unnest(range(5)) AS tests_m,
           unnest(['BLOOD_TEST', 'MRI', 'CT_SCAN', 'X_RAY', 'ULTRASOUND']) AS tests,
           unnest([BLOOD_TEST, MRI, CT_SCAN, X_RAY, ULTRASOUND]) AS total_tests
    FROM (SELECT *, row_number() OVER (ORDER BY Total_tests DESC, diagnosis NULLS FIRST) - 1
                        AS diagnosis_m
          FROM ${tests_by_diagnosis})
)
