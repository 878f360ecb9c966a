-- uses: accepted_messages
SELECT message_id,
       coalesce(event_id,
                md5('message_id/' || message_id || '/' || epoch_us(received_at))::UUID::VARCHAR) AS assigned_id,
       event_id, event_time, card_id, merchant_id, merchant_category, amount, currency, country_code, pos_type, mcc
FROM accepted_messages
