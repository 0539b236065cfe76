SELECT strftime(admit_date + k::INT, '%Y-%m') AS month, bed_occupancy,
       count(DISTINCT patient_id) AS patients, count(*) AS billed_days,
       sum(billing_amount * (k + 1) // n - billing_amount * k // n)::BIGINT AS earned
FROM (SELECT patient_id, admit_date, bed_occupancy, billing_amount, greatest(days, 1) AS n,
             unnest(range(greatest(days, 1))) AS k
      FROM ${_shown_stays} WHERE billing_amount IS NOT NULL AND days >= 0)
GROUP BY ALL
