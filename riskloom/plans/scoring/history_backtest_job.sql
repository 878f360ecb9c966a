-- uses: payment_inputs as model_inputs, tree_probabilities, first_deliveries, event_labels
SELECT model_alias, timezone('UTC', event_time)::DATE AS event_date, model_version,
       count(*) AS payments,
       count(*) FILTER (flags) AS flagged,
       count(*) FILTER (flags AND models_flagging = 1) AS sole_flags,
       count(*) FILTER (flags AND actual_label = 1) AS tp,
       count(*) FILTER (flags AND actual_label = 0) AS fp,
       count(*) FILTER (NOT flags AND actual_label = 1) AS fn,
       count(*) FILTER (NOT flags AND actual_label = 0) AS tn,
       coalesce(sum(cents) FILTER (flags AND actual_label = 1), 0) / 100 AS caught_amount,
       coalesce(sum(cents) FILTER (flags AND actual_label = 0), 0) / 100 AS blocked_amount,
       coalesce(sum(cents) FILTER (NOT flags AND actual_label = 1), 0) / 100 AS missed_amount
FROM (
    SELECT *, probability >= 0.5 AS flags, count(*) FILTER (flags) OVER (PARTITION BY row_id) AS models_flagging
    FROM tree_probabilities
    WHERE model_alias IN ('production', 'staging')
)
JOIN first_deliveries ON row_id = record_id
LEFT JOIN event_labels USING (event_id)
GROUP BY ALL
