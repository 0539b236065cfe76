SELECT query_name AS panel, row_count
FROM ${sql_script_run}
WHERE query_name NOT IN ('average_stay', 'distinct_tests')
