SELECT diagnosis, sum(billing_amount)::BIGINT AS Total_billing_amount,
       sum(health_insurance_amount)::BIGINT AS Total_insurance_covered,
       count(*) AS Number_of_patients,
       round(100000 * sum(health_insurance_amount) // nullif(sum(billing_amount), 0) / 10) / 100
           AS Coverage_percentage
FROM ${_shown_stays} GROUP BY ALL
