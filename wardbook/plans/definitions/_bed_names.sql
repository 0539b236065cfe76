-- Each spelling of a bed type in the stays or the changes, and the one that is shown for it.
SELECT bed_occupancy,
       min(bed_occupancy) OVER (PARTITION BY strip_accents(lower(bed_occupancy))) AS shown
FROM (SELECT bed_occupancy FROM stays UNION SELECT bed_occupancy FROM stay_changes)
