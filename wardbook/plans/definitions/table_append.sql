WITH RECURSIVE ids AS (
    SELECT batch_id, patient_id, count(*) AS copies FROM pending_stays GROUP BY ALL
), batches AS MATERIALIZED (
    SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS turn,
           sum(copies)::BIGINT AS batch_rows,
           sum(if(patient_id IS NULL, copies, 0))::BIGINT AS null_ids,
           count(patient_id) FILTER (copies > 1) AS repeated_ids, list(patient_id) AS wanted
    FROM ids GROUP BY batch_id
), turns(turn, stored_ids, accepted, table_rows, held) AS (
    SELECT 0::BIGINT, 0::BIGINT, false, (SELECT count(*) FROM stays), coalesce(list(patient_id), [])
    FROM stays SEMI JOIN ids USING (patient_id)
    UNION ALL
    SELECT batches.turn, len(list_intersect(held, wanted)) AS clashes,
           null_ids + repeated_ids + clashes = 0 AS fits,
           table_rows + if(fits, batch_rows, 0), if(fits, held || wanted, held)
    FROM turns JOIN batches ON batches.turn = turns.turn + 1
)
SELECT batch_id, batch_rows, null_ids, repeated_ids, stored_ids, accepted, table_rows
FROM batches JOIN turns USING (turn)
