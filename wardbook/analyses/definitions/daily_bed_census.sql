SELECT day AS census_date, bed_occupancy, count(*) AS beds_in_use,
       count(*) FILTER (night = 0) AS new_patients
FROM ${_occupied_nights} GROUP BY ALL
