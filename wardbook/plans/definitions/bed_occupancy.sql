SELECT month, bed_occupancy, coalesce(came, 0) AS total_monthly_admissions,
       coalesce(went, 0) AS total_monthly_discharges
FROM (SELECT month, bed_occupancy, count(*) AS came FROM ${_shown_stays} GROUP BY ALL)
FULL JOIN (SELECT strftime(discharge_date, '%Y-%m') AS month, bed_occupancy, count(*) AS went
           FROM ${_shown_stays} GROUP BY 1, 2)
    USING (month, bed_occupancy)
