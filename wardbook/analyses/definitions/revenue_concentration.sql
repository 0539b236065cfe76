SELECT bucket, count(*) AS patients, min(net) AS lowest_net, max(net) AS highest_net,
       sum(net)::BIGINT AS total_net,
       100 * sum(sum(net)) OVER (ORDER BY bucket) / nullif(sum(sum(net)) OVER (), 0)
           AS cumulative_percent
FROM (
    SELECT net, 1 + 100 * (row_number() OVER (ORDER BY net DESC, patient_id) - 1)
                    // count(*) OVER () AS bucket
    FROM ${_shown_stays} WHERE net IS NOT NULL
)
GROUP BY bucket
