WITH observed AS (
    SELECT diagnosis, coalesce(discharge_date <= DATE '2025-03-31', false) AS ended,
           if(ended, days, DATE '2025-03-31' - admit_date) AS stay_day
    FROM ${_shown_stays}
    WHERE admit_date <= DATE '2025-03-31' AND coalesce(days >= 0, true)
), steps AS (
    SELECT diagnosis, stay_day,
           (SELECT count(*) FROM observed o
            WHERE o.diagnosis IS NOT DISTINCT FROM e.diagnosis AND o.stay_day >= e.stay_day)
               AS at_risk,
           count(*) AS discharged
    FROM observed e WHERE ended GROUP BY diagnosis, stay_day
)
SELECT *, product(1 - discharged / at_risk) OVER (PARTITION BY diagnosis ORDER BY stay_day)
              AS still_in_hospital
FROM steps
