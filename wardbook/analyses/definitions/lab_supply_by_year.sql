SELECT Years,
       count(*) FILTER (test_key = 'blood test') AS BLOOD_TEST,
       count(*) FILTER (test_key = 'mri') AS MRI,
       count(*) FILTER (test_key = 'ct scan') AS CT_SCAN,
       count(*) FILTER (test_key = 'x-ray') AS X_RAY,
       count(*) FILTER (test_key = 'ultrasound') AS ULTRASOUND,
       count(*) AS Number_of_tests
FROM ${_shown_stays} GROUP BY ALL
