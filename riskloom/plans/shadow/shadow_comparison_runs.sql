-- uses: hourly_results as labelled_scores, ranking_quality
SELECT subject.version AS shadow_model_version, subject.hour_start AS run_start, scored_events,
       frauds + non_frauds AS labelled_events, frauds, roc_auc,
       run_start IS NOT DISTINCT FROM
           max(run_start) FILTER (roc_auc IS NOT NULL) OVER (PARTITION BY shadow_model_version) AS is_latest
FROM ranking_quality
JOIN (SELECT subject, count(*) AS scored_events FROM labelled_scores GROUP BY subject) USING (subject)
