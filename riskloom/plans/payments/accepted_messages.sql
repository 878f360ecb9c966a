-- uses: checked_messages
SELECT message_id, message_id AS delivery_id, received_at, wall_clock,
       body ->> 'event_id' AS event_id,
       timezone('UTC', wall_clock - to_minutes((stamp.sign || '0' || stamp.hours)::INT * 60
                                              + (stamp.sign || '0' || stamp.minutes)::INT)) AS event_time,
       body ->> 'card_id' AS card_id,
       body ->> 'merchant_id' AS merchant_id,
       body ->> 'merchant_category' AS merchant_category,
       TRY_CAST(sent_amount::VARCHAR AS DECIMAL(34, 18)) * 100 AS exact_cents,
       (round(exact_cents) - (exact_cents % 2 = 0.5)::INT)::BIGINT AS cents,
       cents / 100 AS amount,
       coalesce(body ->> 'currency', 'USD') AS currency,
       body ->> 'country_code' AS country_code,
       body ->> 'pos_type' AS pos_type,
       (body ->> 'mcc')::INT AS mcc
FROM checked_messages
WHERE reason IS NULL
