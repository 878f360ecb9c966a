-- uses: served_cards, served_merchants
SELECT record_id, card_id, merchant_id,
       coalesce(risk_score::DOUBLE, 0) AS card_risk_score,
       coalesce(fraud_rate_30d::DOUBLE, 0) AS merchant_fraud_rate_30d,
       coalesce(avg_amount::DOUBLE, 0) AS merchant_avg_amount,
       coalesce(avg_spend_30d::DOUBLE, 0) AS card_avg_spend_30d,
       coalesce(string_split(nullif(typical_countries, ''), ','), []) AS card_typical_countries
FROM card_transactions
LEFT JOIN served_cards USING (card_id)
LEFT JOIN served_merchants USING (merchant_id)
