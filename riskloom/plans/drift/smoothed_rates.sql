-- uses: decisions
-- The recurrence, folded over each replica's flags: a flag decays once for every later decision.
SELECT decision_id, replica_name, scored_at,
       coalesce(list_sum([0.1 * 0.9::DOUBLE ^ (place - flag_place) FOR flag_place IN flag_places]), 0) AS rate
FROM (
    SELECT *, list(place) FILTER (is_fraud) OVER (PARTITION BY replica_name ORDER BY place) AS flag_places
    FROM (
        SELECT *, row_number() OVER (PARTITION BY replica_name ORDER BY scored_at, decision_id) AS place FROM decisions
    )
)
