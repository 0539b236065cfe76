SELECT diagnosis, round(1000 * sum(gap) // count(*) / 10) / 100 AS avg_followup_delay,
       count(*) AS Total_Followups, count(*) FILTER (gap > 30) AS Late_Followups,
       round(100000 * count_if(gap < 30) // count(*) / 10) / 100 AS Early_Followup_Percantage,
       round(100000 * count_if(gap > 30) // count(*) / 10) / 100 AS Late_Followup_Percantage
FROM ${_shown_stays} WHERE gap IS NOT NULL GROUP BY ALL
