SELECT query_no::BIGINT AS query_no, query_name, row_count
FROM (
    SELECT 1, 'monthly_admissions', count(*) FROM ${monthly_admissions}
    UNION ALL SELECT 2, 'top_diagnoses', count(*) FROM ${top_diagnoses}
    UNION ALL SELECT 3, 'bed_occupancy', count(*) FROM ${bed_occupancy}
    UNION ALL SELECT 4, 'length_of_stay', count(*) FROM ${length_of_stay}
    UNION ALL SELECT 5, 'average_stay', count(*) FROM ${average_stay}
    UNION ALL SELECT 6, 'seasonal_admissions', count(*) FROM ${seasonal_admissions}
    UNION ALL SELECT 7, 'distinct_tests', count(*) FROM ${distinct_tests}
    UNION ALL SELECT 8, 'tests_by_diagnosis', count(*) FROM ${tests_by_diagnosis}
    UNION ALL SELECT 9, 'billing_by_diagnosis', count(*) FROM ${billing_by_diagnosis}
    UNION ALL SELECT 10, 'insurance_coverage', count(*) FROM ${insurance_coverage}
    UNION ALL SELECT 11, 'top_rated_doctors', count(*) FROM ${top_rated_doctors}
    UNION ALL SELECT 12, 'test_counts', count(*) FROM ${test_counts}
    UNION ALL SELECT 13, 'followup_compliance', count(*) FROM ${followup_compliance}
    UNION ALL SELECT 14, 'doctor_workload', count(*) FROM ${doctor_workload}
    UNION ALL SELECT 15, 'followup_timeline', count(*) FROM ${followup_timeline}
    UNION ALL SELECT 16, 'lab_supply_by_year', count(*) FROM ${lab_supply_by_year}
    UNION ALL SELECT 17, 'doctor_recovery_time', count(*) FROM ${doctor_recovery_time}
    UNION ALL SELECT 18, 'net_revenue', count(*) FROM ${net_revenue}
) AS results(query_no, query_name, row_count)
