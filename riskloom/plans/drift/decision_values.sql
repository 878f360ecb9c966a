-- uses: decisions
SELECT scored_at, feature, CASE WHEN isfinite(logged) THEN logged END AS value
FROM (
    SELECT scored_at,
           COLUMNS(* EXCLUDE (decision_id, event_id, scored_at, card_id, fraud_score, is_fraud, model_version,
                              inference_latency_ms, online_model_score, chosen_threshold, replica_name))::DOUBLE
    FROM decisions
) UNPIVOT INCLUDE NULLS (logged FOR feature IN (COLUMNS(* EXCLUDE (scored_at))))
