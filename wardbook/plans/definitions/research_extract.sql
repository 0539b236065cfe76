WITH first_round AS (
    SELECT *, count(*) OVER (PARTITION BY month, diagnosis, bed_occupancy) >= 5 AS by_month
    FROM ${_shown_stays}
), second_round AS (
    SELECT *, count(*) OVER (PARTITION BY by_month, Years, diagnosis, bed_occupancy) >= 5 AS named
    FROM first_round
)
SELECT if(by_month, 1, if(named, 2, 3))::BIGINT AS release_round,
       if(by_month, month, strftime(admit_date, '%Y')) AS period,
       if(named, diagnosis, NULL) AS diagnosis, bed_occupancy, test, days AS stay_days,
       followup_date IS NOT NULL AS followed_up, billing_amount, health_insurance_amount
FROM second_round
QUALIFY count(*) OVER (PARTITION BY named, Years, bed_occupancy) >= 5
