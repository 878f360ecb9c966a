-- uses: checked_payments
SELECT record_id, status,
       coalesce(event_id, md5('record_id/' || record_id || '/' || epoch_us(received_at))::UUID::VARCHAR) AS assigned_id,
       event_id, event_time, card_id, merchant_id, merchant_category, amount, currency, country_code, pos_type, mcc
FROM checked_payments
