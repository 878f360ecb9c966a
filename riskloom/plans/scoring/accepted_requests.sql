-- The requests whose body is an object in which every known field is null or has its declared type.
SELECT request_id, received_at, body
FROM (
    SELECT *, TRY_CAST(payload AS JSON) AS body,
           ['tx_count_1m', 'tx_count_5m', 'tx_count_1h', 'tx_count_24h', 'amount_sum_1h', 'amount_avg_1h',
            'amount_max_1h', 'amount_sum_24h', 'distinct_merchants_1h', 'distinct_countries_1h'] AS velocity_names
    FROM scoring_requests
)
WHERE json_type(body) = 'OBJECT'
  AND coalesce(json_type(body, '$.velocity') IN ('OBJECT', 'NULL'), true)
  AND list_bool_and([coalesce(json_type(body, '$.' || field) IN ('VARCHAR', 'NULL'), true)
                     FOR field IN ['event_id', 'timestamp', 'card_id', 'merchant_id', 'merchant_category', 'currency',
                                   'country_code', 'pos_type']])
  AND list_bool_and([coalesce(json_type(body, '$.' || field) IN ('UBIGINT', 'BIGINT', 'NULL'), true)
                     FOR field IN ['timestamp_unix_ms', 'timestamp_epoch_ms', 'hour_of_day', 'day_of_week', 'mcc']])
  AND list_bool_and([coalesce(json_type(body, '$.' || field) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'), true)
                     FOR field IN ['amount', 'card_risk_score', 'merchant_fraud_rate_30d', 'merchant_avg_amount',
                                   'card_avg_spend_30d']
                                  || ['velocity_' || suffix FOR suffix IN velocity_names]
                                  || ['velocity.' || suffix FOR suffix IN velocity_names]])
