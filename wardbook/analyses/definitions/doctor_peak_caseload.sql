WITH caseloads AS (
    SELECT doctor, day, count(*) AS patients,
           day - (row_number() OVER (PARTITION BY doctor ORDER BY day))::INT AS run
    FROM ${_occupied_nights} WHERE doctor IS NOT NULL GROUP BY doctor, day
)
SELECT doctor, max(patients) AS peak_patients, first(day ORDER BY patients DESC, day) AS peak_date,
       count(*) AS busy_days, max(run_days) AS longest_busy_run
FROM (SELECT *, count(*) OVER (PARTITION BY doctor, run) AS run_days FROM caseloads)
GROUP BY doctor
