-- uses: decision_scores as labelled_scores, ranking_quality
SELECT subject AS model_version, frauds, non_frauds, roc_auc, average_precision FROM ranking_quality
