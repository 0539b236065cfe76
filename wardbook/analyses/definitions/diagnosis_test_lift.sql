WITH counted AS (FROM ${_shown_stays} WHERE diagnosis IS NOT NULL AND test IS NOT NULL)
SELECT diagnosis, test, coalesce(together, 0) AS observed,
       diagnosed * tested / sum(together) OVER () AS expected, observed / expected AS lift
FROM (
    SELECT diagnosis, count(*) AS diagnosed,
           unnest((SELECT list(DISTINCT test) FROM counted)) AS test
    FROM counted GROUP BY diagnosis
)
JOIN (SELECT test, count(*) AS tested FROM counted GROUP BY ALL) USING (test)
LEFT JOIN (SELECT diagnosis, test, count(*) AS together FROM counted GROUP BY ALL)
    USING (diagnosis, test)
