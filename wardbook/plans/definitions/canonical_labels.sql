WITH spellings AS (
    SELECT column_name, spelling, count(*) - count(batch_id) AS stored_rows,
           count(batch_id) AS pending_rows
    FROM (FROM stays UNION ALL BY NAME FROM pending_stays)
    UNPIVOT (spelling FOR column_name IN (diagnosis, bed_occupancy, test, doctor))
    GROUP BY ALL
)
SELECT column_name, spelling,
       coalesce(min(spelling) FILTER (stored_rows > 0) OVER same, min(spelling) OVER same)
           AS canonical,
       stored_rows, pending_rows
FROM spellings
WINDOW same AS (PARTITION BY column_name, strip_accents(lower(spelling)))
