SELECT unnest(listed) AS feature, generate_subscripts(listed, 1) - 1 AS feature_index,
       feature_index IN (2, 3, 4) AS is_categorical
FROM (
    SELECT ['amount', 'hour_of_day', 'day_of_week', 'merchant_category_encoded', 'pos_type_encoded', 'tx_count_1m',
            'tx_count_5m', 'tx_count_1h', 'tx_count_24h', 'amount_sum_1h', 'amount_avg_1h', 'amount_max_1h',
            'amount_sum_24h', 'distinct_merchants_1h', 'distinct_countries_1h', 'card_risk_score',
            'merchant_fraud_rate_30d', 'merchant_avg_amount', 'card_avg_spend_30d', 'amount_vs_avg_ratio',
            'amount_vs_merchant_ratio'] AS listed
)
