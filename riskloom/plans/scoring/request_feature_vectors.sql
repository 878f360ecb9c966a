-- uses: request_calendar_features
SELECT request_id,
       ([amount, hour_of_day, day_of_week,
         coalesce(list_position(['retail', 'food', 'travel', 'entertainment', 'online', 'atm', 'utility',
                                 'healthcare'], body ->> 'merchant_category') - 1, 8),
         coalesce(list_position(['swipe', 'contactless', 'online'], body ->> 'pos_type'), 0)]
        || [coalesce(nullif(json_extract_string(body, '$.velocity.' || field)::DOUBLE, 0),
                     json_extract_string(body, '$.velocity_' || field)::DOUBLE, 0)
            FOR field IN ['tx_count_1m', 'tx_count_5m', 'tx_count_1h', 'tx_count_24h', 'amount_sum_1h', 'amount_avg_1h',
                          'amount_max_1h', 'amount_sum_24h', 'distinct_merchants_1h', 'distinct_countries_1h']]
        || profile
        || [amount / coalesce(nullif(profile[4], 0), 1), amount / coalesce(nullif(profile[3], 0), 1)]
       )::FLOAT[] AS features
FROM (
    SELECT *, coalesce((body ->> 'amount')::DOUBLE, 0) AS amount,
           [coalesce(json_extract_string(body, '$.' || field)::DOUBLE, 0)
            FOR field IN ['card_risk_score', 'merchant_fraud_rate_30d', 'merchant_avg_amount',
                          'card_avg_spend_30d']] AS profile
    FROM accepted_requests
)
JOIN request_calendar_features USING (request_id)
