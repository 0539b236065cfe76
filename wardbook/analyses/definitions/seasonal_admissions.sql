SELECT Years, season, count(*) AS Seasonal_Admissions FROM ${_shown_stays} GROUP BY ALL
