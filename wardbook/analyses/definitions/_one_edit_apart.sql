-- Both orders of all pairs of label keys, within a column, that are at most one edit apart.
-- levenshtein counts bytes, so it only shortlists; a pair is confirmed character by character.
WITH keys AS (
    SELECT DISTINCT column_name, strip_accents(lower(spelling)) AS name
    FROM stays UNPIVOT (spelling FOR column_name IN (diagnosis, bed_occupancy, test, doctor))
), one_way AS (
    SELECT a.column_name, a.name AS one, b.name AS other
    FROM keys a JOIN keys b ON a.column_name = b.column_name AND levenshtein(a.name, b.name) <= 4
    WHERE list_bool_or([
        left(a.name, i) || substr(a.name, i + 2) = b.name
            OR (length(a.name) = length(b.name) AND left(a.name, i) = left(b.name, i)
                AND substr(a.name, i + 2) = substr(b.name, i + 2))
        FOR i IN range(length(a.name))
    ])
)
FROM one_way UNION SELECT column_name, other, one FROM one_way
