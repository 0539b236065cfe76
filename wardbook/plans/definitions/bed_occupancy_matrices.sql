WITH known AS (FROM ${bed_occupancy} WHERE month IS NOT NULL AND bed_occupancy IS NOT NULL)
SELECT unnest(['admissions', 'discharges']) AS measure, month, bed_occupancy,
       unnest([coalesce(total_monthly_admissions, 0), coalesce(total_monthly_discharges, 0)])
           AS patients
FROM (SELECT month, unnest((SELECT list(DISTINCT bed_occupancy) FROM known)) AS bed_occupancy
      FROM known GROUP BY month)
LEFT JOIN known USING (month, bed_occupancy)
