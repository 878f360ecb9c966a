-- uses: velocity_backfill, point_in_time_profiles
SELECT record_id, amount,
       hour(timezone('UTC', delivery.event_time))::DOUBLE AS hour_of_day,
       (isodow(timezone('UTC', delivery.event_time)) - 1)::DOUBLE AS day_of_week,
       (list_position(['retail', 'food', 'travel', 'entertainment', 'online', 'atm', 'utility', 'healthcare',
                       'other'], merchant_category) - 1)::DOUBLE AS merchant_category_encoded,
       coalesce(list_position(['swipe', 'contactless', 'online'], pos_type), 0)::DOUBLE AS pos_type_encoded,
       COLUMNS('^.*_(1m|5m|1h|24h)$')::DOUBLE,
       card_risk_score, merchant_fraud_rate_30d, merchant_avg_amount, card_avg_spend_30d,
       amount / coalesce(nullif(card_avg_spend_30d, 0), 1) AS amount_vs_avg_ratio,
       amount / coalesce(nullif(merchant_avg_amount, 0), 1) AS amount_vs_merchant_ratio
FROM valid_payments AS delivery
JOIN velocity_backfill USING (record_id)
JOIN point_in_time_profiles USING (record_id)
