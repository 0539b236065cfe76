SELECT month, count(*) AS monthly_patient_admissions FROM ${_shown_stays} GROUP BY ALL
