WITH labels AS (
    SELECT column_name, strip_accents(lower(spelling)) AS name, min(spelling) AS label,
           count(*) AS stays
    FROM stays UNPIVOT (spelling FOR column_name IN (diagnosis, bed_occupancy, test, doctor))
    GROUP BY ALL
), slips AS (
    FROM ${_one_edit_apart}
    UNION SELECT column_name, name[:-3], name FROM labels WHERE length(name) > 2
)
SELECT typed.column_name, typed.label, typed.stays,
       meant.label AS suggestion, meant.stays AS suggestion_stays
FROM slips
JOIN labels typed ON typed.column_name = slips.column_name AND typed.name = slips.one
JOIN labels meant ON meant.column_name = slips.column_name AND meant.name = slips.other
WHERE meant.stays >= 10 * typed.stays
QUALIFY 1 = row_number() OVER (
    PARTITION BY typed.column_name, typed.name ORDER BY meant.stays DESC, meant.label
)
