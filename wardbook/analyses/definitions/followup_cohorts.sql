SELECT strftime(discharge_date, '%Y-%m') AS month, count(*) AS discharged,
       count(*) FILTER (gap BETWEEN 0 AND 7) AS within_7,
       count(*) FILTER (gap BETWEEN 0 AND 14) AS within_14,
       count(*) FILTER (gap BETWEEN 0 AND 30) AS within_30,
       count(*) FILTER (gap BETWEEN 0 AND 60) AS within_60,
       count(*) FILTER (gap > 60) AS after_60,
       count(*) FILTER (gap < 0) AS before_discharge,
       count(*) FILTER (followup_date IS NULL) AS no_followup
FROM ${_shown_stays} WHERE discharge_date IS NOT NULL GROUP BY 1
