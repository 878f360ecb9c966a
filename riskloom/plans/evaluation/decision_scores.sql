-- uses: labelled_decisions
SELECT model_version AS subject, fraud_score AS score, actual_label FROM labelled_decisions
