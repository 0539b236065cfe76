SELECT diagnosis, if(followup_date IS NULL, 'No Followup', 'Followup present') AS followup_status,
       count(*) AS Patient_count
FROM ${_shown_stays} GROUP BY ALL
