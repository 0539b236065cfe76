-- The stays behind the late share of the follow-up timeline, for some tests and admission dates.
SELECT patient_id, admit_date, diagnosis, test, doctor,
       bigint(datediff(followup_date, discharge_date)) AS followup_gap
FROM stays
WHERE admit_date BETWEEN :first_day AND :last_day
  AND followup_date > date_add(discharge_date, :due_days)
  AND label_key(test) IN (SELECT label_key(wanted) FROM explode(:tests) AS tests(wanted))
