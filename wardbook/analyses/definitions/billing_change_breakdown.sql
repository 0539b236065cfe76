WITH bills AS (
    SELECT Years + shift AS Years, diagnosis, shift = 1 AS earlier, billing_amount AS bill
    FROM ${_shown_stays}, range(2) shifts(shift)
    WHERE admit_date IS NOT NULL AND billing_amount IS NOT NULL
), paired AS (
    SELECT Years, diagnosis,
           sum(if(earlier, bill, 0)) AS b0, sum(if(earlier, 0, bill)) AS b1,
           sum(earlier::INT) AS n0, sum(1 - earlier::INT) AS n1,
           sum(n0) OVER (PARTITION BY Years) AS all0, sum(n1) OVER (PARTITION BY Years) AS all1
    FROM bills GROUP BY Years, diagnosis
)
SELECT Years, diagnosis, b0::BIGINT AS billed_before, b1::BIGINT AS billed,
       round(10 * b0 * (all1 - all0) // all0 / 10)::BIGINT AS volume_effect,
       if(n0 * n1 = 0, 0, round(10 * (b1 * n0 - b0 * n1) // n0 / 10))::BIGINT AS price_effect,
       billed - billed_before - volume_effect - price_effect AS mix_effect
FROM paired WHERE all0 > 0 AND all1 > 0
