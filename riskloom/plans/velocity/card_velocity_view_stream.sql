-- uses: velocity_stream
SELECT payment.card_id, record_id, payment.event_time, received_at + INTERVAL 25 HOURS AS expires_at,
       velocity_stream.* EXCLUDE (record_id, card_id, event_time)
FROM valid_payments AS payment
JOIN velocity_stream USING (record_id)
QUALIFY row_number() OVER (PARTITION BY payment.card_id
                           ORDER BY payment.event_time DESC, received_at DESC, record_id DESC) = 1
