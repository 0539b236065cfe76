WITH attended AS (
    SELECT *, count(diagnosis) OVER (PARTITION BY doctor, diagnosis) AS cases
    FROM ${_shown_stays} WHERE doctor IS NOT NULL
)
SELECT doctor, count(*) AS patients, rank() OVER (ORDER BY count(*) DESC) AS workload_rank,
       round(1000 * sum(days) // count(days) / 10) / 100 AS avg_stay,
       count(*) FILTER (feedback = 5) AS five_star_ratings,
       round(100000 * count(followup_date) // count(*) / 10) / 100 AS followup_percent,
       sum(net)::BIGINT AS net_revenue,
       first(diagnosis ORDER BY cases DESC, diagnosis) AS main_diagnosis
FROM attended GROUP BY doctor
