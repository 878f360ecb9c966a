SELECT *
FROM card_transactions
QUALIFY event_id IS NULL
     OR coalesce(lag(received_at) OVER (PARTITION BY event_id ORDER BY received_at, record_id)
                 < received_at - INTERVAL 25 HOURS, true)
