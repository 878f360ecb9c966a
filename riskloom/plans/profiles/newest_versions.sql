-- uses: deliveries
-- Each delivery's newest card and merchant version at its event time, however old.
SELECT record_id, event_time,
       (SELECT arg_max(version, (version.event_timestamp, version.created)) FROM card_stats AS version
        WHERE version.card_id = payment.card_id AND version.event_timestamp <= payment.event_time) AS card,
       (SELECT arg_max(version, (version.event_timestamp, version.created)) FROM merchant_stats AS version
        WHERE version.merchant_id = payment.merchant_id AND version.event_timestamp <= payment.event_time) AS merchant
FROM deliveries AS payment
