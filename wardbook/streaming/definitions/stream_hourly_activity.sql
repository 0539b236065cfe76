SELECT date_trunc('hour', changed_at) AS hour_start, change_type,
       count(*) FILTER (received_at <= changed_at + INTERVAL 24 HOURS) AS on_time,
       count(*) FILTER (received_at > changed_at + INTERVAL 24 HOURS) AS late
FROM (SELECT DISTINCT * FROM stay_changes) GROUP BY ALL
