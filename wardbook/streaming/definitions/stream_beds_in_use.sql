SELECT shown AS bed_occupancy, count(*) AS beds_in_use, min(admit_date) AS earliest_admit_date
FROM ${merge_stay_changes} LEFT JOIN ${_bed_names} USING (bed_occupancy)
WHERE admit_date IS NOT NULL AND discharge_date IS NULL
GROUP BY shown
