-- uses: newest_versions
SELECT record_id,
       card.event_timestamp AS card_profile_time,
       merchant.event_timestamp AS merchant_profile_time,
       coalesce(card.risk_score::DOUBLE, 0) AS card_risk_score,
       coalesce(merchant.fraud_rate_30d::DOUBLE, 0) AS merchant_fraud_rate_30d,
       coalesce(merchant.avg_amount::DOUBLE, 0) AS merchant_avg_amount,
       coalesce(card.avg_spend_30d::DOUBLE, 0) AS card_avg_spend_30d,
       coalesce(string_split(nullif(card.typical_countries, ''), ','), []) AS card_typical_countries
FROM (
    SELECT record_id,
           CASE WHEN card.event_timestamp >= event_time - INTERVAL 720 HOURS THEN card END AS card,
           CASE WHEN merchant.event_timestamp >= event_time - INTERVAL 720 HOURS THEN merchant END AS merchant
    FROM newest_versions
)
