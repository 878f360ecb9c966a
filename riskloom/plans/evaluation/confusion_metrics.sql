-- uses: labelled_decisions
SELECT model_version,
       count(*) FILTER (fraud_score >= 0.5 AND actual_label = 1) AS tp,
       count(*) FILTER (fraud_score >= 0.5 AND actual_label = 0) AS fp,
       count(*) FILTER (fraud_score < 0.5 AND actual_label = 1) AS fn,
       count(*) FILTER (fraud_score < 0.5 AND actual_label = 0) AS tn,
       round_even((tp + fn) / count(*), 4) AS label_rate,
       round_even(tp / greatest(tp + fp, 1), 4) AS precision_score,
       round_even(tp / greatest(tp + fn, 1), 4) AS recall_score,
       round_even(2 * tp / greatest(2 * tp + fp + fn, 1), 4) AS f1_score
FROM labelled_decisions
GROUP BY model_version
