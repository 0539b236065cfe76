FROM (SELECT diagnosis, if(diagnosis IS NULL, 0, Total_tests) AS diagnosis_count
      FROM ${tests_by_diagnosis})
QUALIFY row_number() OVER (ORDER BY diagnosis_count DESC, diagnosis) <= 5
