WITH RECURSIVE spellings AS (
    SELECT doctor, strip_accents(lower(doctor)) AS name, count(*) AS patients
    FROM stays WHERE doctor IS NOT NULL GROUP BY ALL
), links AS MATERIALIZED (
    FROM ${_one_edit_apart} WHERE column_name = 'doctor'
), reached(name, other) AS (
    SELECT name, name FROM spellings
    UNION
    SELECT name, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT doctor, patients,
       first_value(doctor) OVER (PARTITION BY root ORDER BY patients DESC, doctor) AS cluster_name,
       count(*) OVER (PARTITION BY root) AS cluster_spellings,
       (sum(patients) OVER (PARTITION BY root))::BIGINT AS cluster_patients
FROM spellings JOIN (SELECT name, min(other) AS root FROM reached GROUP BY name) USING (name)
