SELECT month, diagnosis, count(*) AS admissions FROM ${_shown_stays} GROUP BY ALL
