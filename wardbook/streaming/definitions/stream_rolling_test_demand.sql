SELECT changed_at::DATE - days_in::INT AS window_start, shown AS test,
       count(DISTINCT change_id) AS tests_ordered
FROM (SELECT change_id, change_type, changed_at, unnest(range(7)) AS days_in,
             min(test) OVER (PARTITION BY strip_accents(lower(test))) AS shown
      FROM stay_changes)
WHERE change_type = 'admit' AND shown IS NOT NULL
GROUP BY ALL
