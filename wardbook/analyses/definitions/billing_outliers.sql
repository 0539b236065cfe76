WITH charges AS (
    SELECT patient_id, [diagnosis, bed_occupancy] AS peers,
           billing_amount // greatest(days, 1) AS daily_charge
    FROM ${_shown_stays} WHERE billing_amount IS NOT NULL AND days >= 0
), quartiles AS (
    SELECT peers, list(daily_charge ORDER BY daily_charge)[(count(*) + 3) // 4] AS q1,
           list(daily_charge ORDER BY daily_charge)[(3 * count(*) + 3) // 4] AS q3
    FROM charges GROUP BY peers HAVING count(*) >= 20
)
SELECT patient_id, daily_charge, q1, q3, if(daily_charge > q3, 'high', 'low') AS direction
FROM charges JOIN quartiles ON charges.peers IS NOT DISTINCT FROM quartiles.peers
WHERE greatest(daily_charge - q3, q1 - daily_charge) > 3 * (q3 - q1)
