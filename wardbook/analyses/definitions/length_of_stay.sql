SELECT diagnosis, round(1000 * sum(days) // count(days) / 10) / 100 AS avg_stay,
       max(days) AS max_stay
FROM ${_shown_stays} GROUP BY ALL
