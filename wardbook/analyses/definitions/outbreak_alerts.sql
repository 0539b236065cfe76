WITH weeks AS (
    SELECT diagnosis, date_trunc('week', admit_date)::DATE AS week_start, count(*) AS admissions
    FROM ${_shown_stays} GROUP BY ALL
)
SELECT *, admissions / baseline AS ratio
FROM (
    SELECT this.*, sum(earlier.admissions) / 8 AS baseline
    FROM weeks this
    JOIN weeks earlier ON earlier.diagnosis = this.diagnosis
                      AND this.week_start - earlier.week_start BETWEEN 7 AND 56
    GROUP BY ALL
)
WHERE admissions >= 5 AND admissions > 2.5 * baseline
