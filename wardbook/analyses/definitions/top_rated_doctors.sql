SELECT doctor, string_agg(diagnosis, ',' ORDER BY strip_accents(lower(diagnosis))) AS diagnosis,
       5::DOUBLE AS feedback, sum(ratings)::BIGINT AS number_of_ratings
FROM (SELECT doctor, diagnosis, count(*) AS ratings FROM ${_shown_stays} WHERE feedback = 5
      GROUP BY ALL)
GROUP BY doctor
