SELECT Years, doctor, count(DISTINCT patient_id) AS Patients_attended,
       round(trunc(sum(units) / count(units) / 10) / 10) / 100 AS Average_feedback
FROM (SELECT *, if(isfinite(feedback), round(feedback::DOUBLE * 10000), NULL) AS units
      FROM ${_shown_stays})
GROUP BY ALL
