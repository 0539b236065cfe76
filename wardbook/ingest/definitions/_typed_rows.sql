-- The raw cells put together again as typed rows.
SELECT origin, part_id, row_id, malformed, count(problem) > 0 AS faulty,
       try_cast(max(whole) FILTER (column_name = 'patient_id') AS BIGINT) AS patient_id,
       max(day) FILTER (column_name = 'admit_date') AS admit_date,
       max(day) FILTER (column_name = 'discharge_date') AS discharge_date,
       max(text) FILTER (column_name = 'diagnosis') AS diagnosis,
       max(text) FILTER (column_name = 'bed_occupancy') AS bed_occupancy,
       max(text) FILTER (column_name = 'test') AS test,
       max(text) FILTER (column_name = 'doctor') AS doctor,
       max(day) FILTER (column_name = 'followup_date') AS followup_date,
       max(rating) FILTER (column_name = 'feedback') AS feedback,
       try_cast(max(whole) FILTER (column_name = 'billing_amount') AS INT) AS billing_amount,
       try_cast(max(whole) FILTER (column_name = 'health_insurance_amount') AS INT)
           AS health_insurance_amount
FROM ${_raw_cells} GROUP BY ALL
