-- uses: accepted_requests
SELECT request_id,
       CASE WHEN time_source = 'explicit' THEN (body ->> 'hour_of_day')::BIGINT ELSE hour(moment) END AS hour_of_day,
       CASE WHEN time_source = 'explicit' THEN (body ->> 'day_of_week')::BIGINT
            ELSE isodow(moment) - 1 END AS day_of_week,
       time_source
FROM (
    SELECT *,
           [CASE WHEN millis::BIGINT BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(millis::BIGINT) END
            FOR millis IN [body ->> 'timestamp_unix_ms', body ->> 'timestamp_epoch_ms']] AS epochs,
           TRY_CAST(regexp_extract(body ->> 'timestamp',
               '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d)(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?$', 1)
               AS TIMESTAMP) AS written,
           coalesce(epochs[1], epochs[2], written, timezone('UTC', received_at)) AS moment,
           CASE WHEN (body ->> 'hour_of_day') IS NOT NULL AND (body ->> 'day_of_week') IS NOT NULL THEN 'explicit'
                WHEN epochs[1] IS NOT NULL THEN 'unix_ms'
                WHEN epochs[2] IS NOT NULL THEN 'epoch_ms'
                WHEN written IS NOT NULL THEN 'text'
                ELSE 'received' END AS time_source
    FROM accepted_requests
)
