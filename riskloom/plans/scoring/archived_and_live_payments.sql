-- uses: checked_payments, accepted_messages
SELECT 'archived ' || record_id AS record_id, event_time, card_id, merchant_id, merchant_category, amount, cents,
       country_code, pos_type
FROM checked_payments
WHERE status = 'valid'
UNION ALL
SELECT 'live ' || message_id, event_time, card_id, merchant_id, merchant_category, amount, cents, country_code, pos_type
FROM accepted_messages
