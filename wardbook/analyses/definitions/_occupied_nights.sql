-- One row for each night that a stay spent in a bed.
SELECT *, admit_date + night::INT AS day
FROM (
    SELECT doctor, bed_occupancy, admit_date,
           unnest(range(least(discharge_date, DATE '2025-04-01') - admit_date)) AS night
    FROM ${_shown_stays}
)
