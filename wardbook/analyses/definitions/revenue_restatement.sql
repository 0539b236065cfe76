WITH at_close AS (
    FROM (FROM stays UNION ALL BY NAME FROM stay_changes WHERE received_at < TIMESTAMP '2025-05-01')
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND change_type IS DISTINCT FROM 'void'
), states AS (
    SELECT *, billing_amount::BIGINT - health_insurance_amount AS net
    FROM (SELECT *, true AS closing FROM at_close
          UNION ALL BY NAME SELECT *, false AS closing FROM ${merge_stay_changes})
)
SELECT strftime(admit_date, '%Y-%m') AS month,
       count(*) FILTER (closing) AS patients_at_close,
       count(*) FILTER (NOT closing) AS patients_final,
       coalesce(sum(net) FILTER (closing), 0)::BIGINT AS net_at_close,
       coalesce(sum(net) FILTER (NOT closing), 0)::BIGINT AS net_final,
       net_final - net_at_close AS restatement
FROM states GROUP BY 1
