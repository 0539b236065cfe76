SELECT doctor, diagnosis, test, count(*) AS estimated_stays
FROM ${_shown_stays}
WHERE doctor IS NOT NULL AND diagnosis IS NOT NULL AND test IS NOT NULL
GROUP BY doctor, diagnosis, test
QUALIFY count(*) >= 0.0005 * sum(count(*)) OVER ()
