-- uses: drift_history
SELECT alert_name, min(tick) AS pending_since, severity, pending_since + to_minutes(hold_minutes) AS fired_at,
       max(tick) AS last_true_at, max(drift_share) AS peak_share
FROM (
    SELECT *, tick - to_minutes(row_number() OVER (PARTITION BY alert_name ORDER BY tick)) AS episode
    FROM (
        SELECT unnest(generate_series(min(checked_at), max(checked_at), INTERVAL 1 MINUTE)) AS tick FROM drift_history
    )
    ASOF JOIN drift_history ON tick >= checked_at
    JOIN (VALUES ('FraudModelDriftHigh', 'warning', 0.3, 10), ('FraudModelDriftCritical', 'critical', 0.4, 5))
         AS rules(alert_name, severity, share_limit, hold_minutes) ON drift_share > share_limit
)
GROUP BY alert_name, severity, hold_minutes, episode
HAVING fired_at <= last_true_at
