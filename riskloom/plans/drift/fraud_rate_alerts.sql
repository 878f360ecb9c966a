-- uses: smoothed_rates
WITH ticks AS (
    SELECT replica_name,
           unnest((SELECT generate_series(time_bucket(INTERVAL 1 MINUTE, min(scored_at)), max(scored_at),
                                          INTERVAL 1 MINUTE) FROM decisions)) AS tick
    FROM (SELECT DISTINCT replica_name FROM decisions)
), readings AS (
    SELECT replica_name, scored_at AS tick, arg_max(rate, decision_id) AS rate FROM smoothed_rates GROUP BY ALL
)
SELECT replica_name, min(tick) AS pending_since, pending_since + INTERVAL 5 MINUTES AS fired_at,
       max(tick) AS last_true_at, max(rate) AS peak_rate
FROM (
    SELECT *, tick - to_minutes(row_number() OVER (PARTITION BY replica_name ORDER BY tick)) AS episode
    FROM ticks
    ASOF JOIN readings USING (replica_name, tick)
    WHERE rate > 0.15
)
GROUP BY replica_name, episode
HAVING fired_at <= last_true_at
