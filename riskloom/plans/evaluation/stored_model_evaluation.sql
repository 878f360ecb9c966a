-- uses: example_scores as labelled_scores, ranking_quality
SELECT subject AS model_alias, model_version, frauds + non_frauds AS n_samples, frauds / n_samples AS fraud_rate,
       roc_auc, average_precision,
       hits / greatest(flagged, 1) AS precision_score,
       hits / greatest(frauds, 1) AS recall_score,
       2 * hits / greatest(flagged + frauds, 1) AS f1_score,
       coalesce(roc_auc >= 0.97 AND average_precision >= 0.8, false) AS passed
FROM ranking_quality
JOIN (
    SELECT subject, model_version, count(*) FILTER (score >= 0.5) AS flagged,
           count(*) FILTER (score >= 0.5 AND actual_label = 1) AS hits
    FROM labelled_scores
    GROUP BY subject, model_version
) USING (subject)
