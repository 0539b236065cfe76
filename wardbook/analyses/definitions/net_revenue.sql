SELECT Years, count(*) AS Total_patients, sum(net)::BIGINT AS Net_Revenue,
       round(100000 * sum(net) // count(net) / 10) / 10000 AS Avg_Revenue_Per_Patient
FROM ${_shown_stays} GROUP BY ALL
