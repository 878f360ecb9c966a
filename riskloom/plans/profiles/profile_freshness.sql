-- uses: newest_versions
SELECT timezone('UTC', event_time)::DATE AS event_date, feature_view,
       count(*) FILTER (age_us <= 720 * 3600000000) AS fresh,
       count(*) FILTER (age_us > 720 * 3600000000) AS expired,
       count(*) FILTER (age_us IS NULL) AS absent,
       avg(age_us / 3600000000) FILTER (age_us <= 720 * 3600000000) AS mean_age_hours
FROM (
    SELECT event_time, unnest(['card_stats', 'merchant_stats']) AS feature_view,
           epoch_us(event_time) - epoch_us(unnest([card.event_timestamp, merchant.event_timestamp])) AS age_us
    FROM newest_versions
    WHERE event_time IS NOT NULL
)
GROUP BY event_date, feature_view
