SELECT Years, season,
       row_number() OVER (PARTITION BY Years, season ORDER BY count(*) DESC, diagnosis) AS place,
       diagnosis, count(*) AS admissions,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY Years, season) AS share_percent
FROM ${_shown_stays}
WHERE admit_date IS NOT NULL AND diagnosis IS NOT NULL
GROUP BY Years, season, diagnosis
QUALIFY place <= 5
