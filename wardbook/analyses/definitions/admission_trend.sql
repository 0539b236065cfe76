WITH counts AS (
    SELECT diagnosis, date_trunc('month', admit_date) AS first_day, count(*) AS admitted
    FROM ${_shown_stays} WHERE admit_date IS NOT NULL GROUP BY ALL
), months AS (
    SELECT diagnosis,
           unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day
    FROM counts GROUP BY diagnosis
)
SELECT diagnosis, strftime(first_day, '%Y-%m') AS month, admissions,
       admissions - lag(admissions) OVER history AS month_change,
       admissions + lag(admissions, 1, 0) OVER history + lag(admissions, 2, 0) OVER history
           AS trailing_3_months,
       100 * (admissions - lag(admissions, 12) OVER history)
           / nullif(lag(admissions, 12) OVER history, 0) AS year_growth_percent
FROM (
    SELECT m.*, coalesce(admitted, 0) AS admissions
    FROM months m
    LEFT JOIN counts c ON m.diagnosis IS NOT DISTINCT FROM c.diagnosis AND m.first_day = c.first_day
)
WINDOW history AS (PARTITION BY diagnosis ORDER BY first_day)
