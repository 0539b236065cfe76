SELECT grouping(Years, diagnosis, bed_occupancy, test) AS rolled_up,
       Years, diagnosis, bed_occupancy, test, count(*) AS patients,
       sum(billing_amount)::BIGINT AS billed, sum(health_insurance_amount)::BIGINT AS insured,
       avg(days) AS avg_stay
FROM ${_shown_stays}
GROUP BY CUBE (Years, diagnosis, bed_occupancy, test)
HAVING count(*) > 0
