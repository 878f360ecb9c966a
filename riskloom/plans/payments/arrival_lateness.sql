SELECT timezone('UTC', received_at)::DATE AS arrival_date,
       count(*) AS deliveries,
       count(*) FILTER (event_time IS NULL) AS untimed,
       count(*) FILTER (lag_us > 0) AS out_of_order,
       count(*) FILTER (lag_us > 3600000000) AS beyond_allowance,
       max(lag_us) AS max_lag_us
FROM (
    SELECT *,
           epoch_us(coalesce(event_time, received_at)) AS time_us,
           CASE WHEN card_id IS NULL THEN 0
                ELSE max(time_us) OVER (PARTITION BY card_id ORDER BY received_at, record_id) - time_us END AS lag_us
    FROM card_transactions
)
GROUP BY arrival_date
