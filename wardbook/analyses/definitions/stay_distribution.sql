SELECT diagnosis, count(*) AS patients,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS median_stay,
       list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_stay,
       list(days ORDER BY days)[(99 * count(*) + 99) // 100] AS p99_stay,
       count(*) FILTER (days = 0) AS same_day,
       count(*) FILTER (days BETWEEN 1 AND 7) AS days_1_to_7,
       count(*) FILTER (days BETWEEN 8 AND 30) AS days_8_to_30,
       count(*) FILTER (days > 30) AS over_30_days
FROM ${_shown_stays} WHERE days >= 0 GROUP BY diagnosis
