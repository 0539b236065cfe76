SELECT doctor, count(*) AS Total_patients, min(days) AS min_recovery_days,
       round(1000 * sum(days) // count(days) / 10) / 100 AS avg_recovery_days,
       max(days) AS max_recovery_days
FROM ${_shown_stays} GROUP BY ALL
