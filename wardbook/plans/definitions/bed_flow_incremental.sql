WITH moves AS (
    FROM (SELECT *, -1 AS sign FROM stays UNION ALL SELECT *, 1 FROM ${merge_stay_changes})
    UNPIVOT (day FOR side IN (admit_date, discharge_date))
)
SELECT strftime(day, '%Y-%m') AS month, shown AS bed_occupancy,
       count(*) FILTER (sign = 1 AND side = 'admit_date') AS total_monthly_admissions,
       count(*) FILTER (sign = 1 AND side = 'discharge_date') AS total_monthly_discharges,
       sum(if(side = 'admit_date', sign, 0))::BIGINT AS admissions_change,
       sum(if(side = 'discharge_date', sign, 0))::BIGINT AS discharges_change
FROM moves JOIN ${_bed_names} USING (bed_occupancy)
GROUP BY 1, 2
