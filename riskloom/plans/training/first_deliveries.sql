-- uses: valid_payments
SELECT event_id, record_id, event_time, cents
FROM valid_payments
QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id ORDER BY received_at, record_id) = 1
