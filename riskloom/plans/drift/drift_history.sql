-- uses: all_checks as checks, check_verdicts
SELECT checked_at, current_rows, drift_share, target_psi, drifted_features, should_retrain, retrain_reason
FROM check_verdicts
