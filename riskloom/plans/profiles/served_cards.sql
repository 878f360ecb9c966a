SELECT *
FROM card_stats
WHERE event_timestamp BETWEEN TIMESTAMPTZ '2025-03-16 00:00:00+00' AND TIMESTAMPTZ '2025-04-15 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY event_timestamp DESC, created DESC) = 1
