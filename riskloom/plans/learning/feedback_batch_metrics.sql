-- uses: usable_entries
SELECT (place - 1) // 100 + 1 AS update_no, count(*)::INT AS batch_size, batch_size = 100 AS flushed,
       max(enqueued_at) AS last_enqueued_at, round_even(avg(label), 4) AS fraud_rate
FROM usable_entries
GROUP BY update_no
