-- The velocity of each row of `arrivals`, from the rows that had arrived in the 25 hours before it.
SELECT own.delivery_id,
       count(*) FILTER (seen.event_time >= own.event_time - INTERVAL 1 MINUTE) AS tx_count_1m,
       count(*) FILTER (seen.event_time >= own.event_time - INTERVAL 5 MINUTES) AS tx_count_5m,
       count(*) FILTER (seen.event_time >= own.hour_ago) AS tx_count_1h,
       count(*) AS tx_count_24h,
       sum(seen.cents) FILTER (seen.event_time >= own.hour_ago) / 100 AS amount_sum_1h,
       round_even(sum(seen.cents) FILTER (seen.event_time >= own.hour_ago) / tx_count_1h, 0) / 100 AS amount_avg_1h,
       max(seen.amount) FILTER (seen.event_time >= own.hour_ago) AS amount_max_1h,
       sum(seen.cents) / 100 AS amount_sum_24h,
       count(DISTINCT seen.merchant_id) FILTER (seen.event_time >= own.hour_ago) AS distinct_merchants_1h,
       count(DISTINCT seen.country_code) FILTER (seen.event_time >= own.hour_ago) AS distinct_countries_1h
FROM (SELECT *, event_time - INTERVAL 1 HOUR AS hour_ago FROM arrivals) AS own
JOIN arrivals AS seen
  ON seen.card_id = own.card_id
 AND epoch_us(own.event_time) - epoch_us(seen.event_time) BETWEEN 0 AND 24 * 3600000000
 AND epoch_us(own.received_at) - epoch_us(seen.received_at) BETWEEN 0 AND 25 * 3600000000
 AND (seen.received_at < own.received_at OR seen.delivery_id <= own.delivery_id)
GROUP BY own.delivery_id
