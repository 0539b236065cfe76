SELECT test, count(*) AS test_count FROM ${_shown_stays} GROUP BY ALL
