-- uses: decision_scores as labelled_scores, thresholds
SELECT subject AS model_version, row_number() OVER (PARTITION BY subject ORDER BY score DESC) - 1 AS point_no,
       score AS threshold, fpr, tpr
FROM (
    SELECT subject, score, fp / all_non_frauds AS fpr, tp / all_frauds AS tpr
    FROM thresholds
    WHERE all_frauds > 0 AND all_non_frauds > 0
    WINDOW curve AS (PARTITION BY subject ORDER BY score DESC)
    QUALIFY row_number() OVER curve = 1 OR [frauds, non_frauds] IS DISTINCT FROM lead([frauds, non_frauds]) OVER curve
    UNION
    SELECT subject, 'infinity'::DOUBLE, 0, 0 FROM thresholds WHERE all_frauds > 0 AND all_non_frauds > 0
)
