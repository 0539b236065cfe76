SELECT strftime(admit_date, '%Y-%m') AS month, count(*) AS patients, count(net) AS billed_patients,
       sum(net)::BIGINT AS net_revenue
FROM (SELECT *, billing_amount::BIGINT - health_insurance_amount AS net FROM ${merge_stay_changes})
GROUP BY ALL
