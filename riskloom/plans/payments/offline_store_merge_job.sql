-- uses: valid_payments, accepted_messages
SELECT origin, delivery_id AS source_id, timezone('UTC', event_time)::DATE AS event_date, event_id, event_time,
       card_id, merchant_id, merchant_category, amount, currency, country_code, pos_type, mcc, received_at
FROM (
    SELECT 'archive' AS origin, * FROM valid_payments
    UNION ALL BY NAME
    SELECT 'live' AS origin, * FROM accepted_messages
)
QUALIFY event_id IS NULL
     OR row_number() OVER (PARTITION BY event_id ORDER BY received_at DESC, origin DESC, delivery_id DESC) = 1
