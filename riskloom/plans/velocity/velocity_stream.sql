-- uses: valid_payments, valid_payments as arrivals, velocity_at_arrival
SELECT record_id, card_id, event_time, velocity_at_arrival.* EXCLUDE (delivery_id)
FROM valid_payments
JOIN velocity_at_arrival USING (delivery_id)
