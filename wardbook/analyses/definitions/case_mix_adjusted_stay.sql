SELECT doctor, count(*) AS patients, sum(days)::BIGINT AS observed_days,
       sum(usual) AS expected_days, observed_days / nullif(expected_days, 0) AS stay_index
FROM (SELECT doctor, days, avg(days) OVER (PARTITION BY diagnosis, bed_occupancy) AS usual
      FROM ${_shown_stays} WHERE days >= 0)
GROUP BY doctor
