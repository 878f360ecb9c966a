-- uses: valid_payments
SELECT record_id, card_id, event_time,
       count(*) OVER (card RANGE INTERVAL 1 MINUTE PRECEDING) AS tx_count_1m,
       count(*) OVER (card RANGE INTERVAL 5 MINUTES PRECEDING) AS tx_count_5m,
       count(*) OVER last_hour AS tx_count_1h,
       count(*) OVER last_day AS tx_count_24h,
       sum(cents) OVER last_hour / 100 AS amount_sum_1h,
       round_even(sum(cents) OVER last_hour / tx_count_1h, 0) / 100 AS amount_avg_1h,
       max(amount) OVER last_hour AS amount_max_1h,
       sum(cents) OVER last_day / 100 AS amount_sum_24h,
       count(DISTINCT merchant_id) OVER last_hour AS distinct_merchants_1h,
       count(DISTINCT country_code) OVER last_hour AS distinct_countries_1h
FROM valid_payments
WINDOW card AS (PARTITION BY card_id ORDER BY event_time),
       last_hour AS (PARTITION BY card_id ORDER BY event_time RANGE INTERVAL 1 HOUR PRECEDING),
       last_day AS (PARTITION BY card_id ORDER BY event_time RANGE INTERVAL 24 HOURS PRECEDING)
