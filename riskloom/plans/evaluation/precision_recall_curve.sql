-- uses: decision_scores as labelled_scores, thresholds
SELECT subject AS model_version, row_number() OVER (PARTITION BY subject ORDER BY score NULLS LAST) - 1 AS point_no,
       score AS threshold, precision_score, recall_score
FROM (
    SELECT subject, score, tp / (tp + fp) AS precision_score, tp / all_frauds AS recall_score
    FROM thresholds
    WHERE all_frauds > 0
    UNION
    SELECT subject, NULL, 1, 0 FROM thresholds WHERE all_frauds > 0
)
