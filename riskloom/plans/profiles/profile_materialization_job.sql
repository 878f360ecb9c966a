-- uses: served_cards, served_merchants
SELECT 'card_stats' AS feature_view, card_id AS entity_id, event_timestamp, created,
       risk_score, avg_spend_30d, typical_countries
FROM served_cards
UNION ALL BY NAME
SELECT 'merchant_stats' AS feature_view, merchant_id AS entity_id, event_timestamp, created,
       fraud_rate_30d, avg_amount, transaction_count_30d
FROM served_merchants
