-- uses: thresholds
SELECT subject, all_frauds::BIGINT AS frauds, all_non_frauds::BIGINT AS non_frauds,
       sum(thresholds.frauds * (all_non_frauds - fp + thresholds.non_frauds / 2))
           / nullif(all_frauds * all_non_frauds, 0) AS roc_auc,
       CASE WHEN roc_auc IS NOT NULL THEN sum(thresholds.frauds * tp / (tp + fp)) / all_frauds END AS average_precision
FROM thresholds
GROUP BY subject, all_frauds, all_non_frauds
