-- uses: paired_scores as labelled_scores, ranking_quality
SELECT shadow_model_version, min(published_at) AS started_at,
       coalesce(max(frauds + non_frauds), 0) AS labelled_events,
       max(roc_auc) FILTER (subject.is_candidate) AS candidate_auc,
       max(roc_auc) FILTER (NOT subject.is_candidate) AS baseline_auc,
       CASE WHEN started_at > TIMESTAMPTZ '2025-04-14 23:30:00+00' THEN 'waiting'
            WHEN candidate_auc IS NULL THEN 'hold'
            WHEN candidate_auc >= baseline_auc - 0.01 THEN 'promote'
            ELSE 'blocked' END AS verdict
FROM timed_results
LEFT JOIN ranking_quality ON subject.version = shadow_model_version
WHERE published_at <= TIMESTAMPTZ '2025-04-15 00:00:00+00'
GROUP BY shadow_model_version
