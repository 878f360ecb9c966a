-- uses: checked_payments
SELECT *, record_id AS delivery_id FROM checked_payments WHERE status = 'valid'
