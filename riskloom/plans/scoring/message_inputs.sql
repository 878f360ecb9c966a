-- uses: enrichment_stream_job
SELECT message_id AS row_id,
       [amount, hour(wall_clock), isodow(wall_clock) - 1,
        list_position(['retail', 'food', 'travel', 'entertainment', 'online', 'atm', 'utility', 'healthcare',
                       'other'], merchant_category) - 1,
        coalesce(list_position(['swipe', 'contactless', 'online'], pos_type), 0),
        tx_count_1m, tx_count_5m, tx_count_1h, tx_count_24h, amount_sum_1h, amount_avg_1h, amount_max_1h,
        amount_sum_24h, distinct_merchants_1h, distinct_countries_1h,
        card_risk_score, merchant_fraud_rate_30d, merchant_avg_amount, card_avg_spend_30d,
        amount / coalesce(nullif(card_avg_spend_30d, 0), 1),
        amount / coalesce(nullif(merchant_avg_amount, 0), 1)]::FLOAT[] AS features
FROM enrichment_stream_job
JOIN (SELECT message_id, wall_clock FROM accepted_messages) USING (message_id)
