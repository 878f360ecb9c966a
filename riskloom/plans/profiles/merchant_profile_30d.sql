-- uses: valid_payments
SELECT merchant_id, midnight AS event_timestamp,
       avg(known_label)::FLOAT AS fraud_rate_30d,
       (avg(cents) / 100)::FLOAT AS avg_amount,
       count(*)::INT AS transaction_count_30d
FROM (
    SELECT merchant_id, midnight, cents,
           (SELECT first(actual_label ORDER BY labelled_at DESC, actual_label DESC) FROM fraud_outcomes AS verdict
            WHERE verdict.event_id = payment.event_id AND actual_label IS NOT NULL
              AND labelled_at <= midnight) AS known_label
    FROM valid_payments AS payment
    JOIN generate_series(TIMESTAMPTZ '2025-03-02 00:00:00+00', TIMESTAMPTZ '2025-04-15 00:00:00+00',
                         INTERVAL 24 HOURS) AS days(midnight)
      ON event_time >= midnight - INTERVAL 720 HOURS AND event_time < midnight
)
GROUP BY merchant_id, midnight
