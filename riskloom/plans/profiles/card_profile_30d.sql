-- uses: valid_payments
SELECT card_id,
       (SELECT first(risk_score ORDER BY version.event_timestamp DESC, created DESC) FROM card_stats AS version
        WHERE version.card_id = by_country.card_id
          AND version.event_timestamp <= TIMESTAMPTZ '2025-04-15 00:00:00+00') AS risk_score,
       (sum(cents) / sum(payments) / 100)::FLOAT AS avg_spend_30d,
       array_to_string(list(country_code ORDER BY payments DESC, country_code)[:3], ',') AS typical_countries,
       TIMESTAMPTZ '2025-04-15 00:00:00+00' AS event_timestamp
FROM (
    SELECT card_id, country_code, count(*) AS payments, sum(cents) AS cents
    FROM valid_payments
    WHERE event_time >= TIMESTAMPTZ '2025-03-16 00:00:00+00' AND event_time < TIMESTAMPTZ '2025-04-15 00:00:00+00'
    GROUP BY card_id, country_code
) AS by_country
GROUP BY card_id
