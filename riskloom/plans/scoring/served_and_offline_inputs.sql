-- uses: archived_and_live_payments as valid_payments, archived_and_live_payments as deliveries
-- uses: payment_inputs, message_inputs
SELECT 'served ' || row_id AS row_id, features FROM message_inputs
UNION ALL
SELECT row_id, features FROM payment_inputs WHERE row_id LIKE 'live %'
