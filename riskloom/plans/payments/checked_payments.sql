-- Every archived delivery with its status; valid ones have their amount in cents and a currency.
SELECT * REPLACE (CASE WHEN status = 'valid' THEN cents / 100 ELSE amount END AS amount,
                  CASE WHEN status = 'valid' THEN coalesce(currency, 'USD') ELSE currency END AS currency)
FROM (
    SELECT *,
           CASE WHEN event_time IS NULL OR card_id IS NULL OR merchant_id IS NULL OR merchant_category IS NULL
                     OR amount IS NULL OR country_code IS NULL OR pos_type IS NULL OR mcc IS NULL THEN 'missing_field'
                WHEN merchant_category NOT IN ('retail', 'food', 'travel', 'entertainment', 'online', 'atm',
                                               'utility', 'healthcare', 'other') THEN 'unknown_category'
                WHEN NOT (isfinite(amount) AND amount > 0) THEN 'bad_amount'
                ELSE 'valid' END AS status,
           TRY_CAST(amount::VARCHAR AS DECIMAL(34, 18)) * 100 AS exact_cents,
           (round(exact_cents) - (exact_cents % 2 = 0.5)::INT)::BIGINT AS cents
    FROM card_transactions
)
