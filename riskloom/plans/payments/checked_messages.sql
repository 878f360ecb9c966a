-- Every raw message with its parsed body and the first reason to reject it, if any.
SELECT *,
       CASE WHEN body IS NULL THEN 'malformed'
            WHEN list_bool_or([coalesce(json_type(body, '$.' || field), 'NULL') = 'NULL'
                               FOR field IN ['timestamp', 'card_id', 'merchant_id', 'merchant_category', 'amount',
                                             'country_code', 'pos_type', 'mcc']]) THEN 'missing_field'
            WHEN json_type(body, '$.amount') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                 OR json_type(body, '$.mcc') NOT IN ('UBIGINT', 'BIGINT') OR TRY_CAST(body ->> 'mcc' AS INT) IS NULL
                 OR list_bool_or([coalesce(json_type(body, '$.' || field), 'NULL') NOT IN ('VARCHAR', 'NULL')
                                  FOR field IN ['event_id', 'timestamp', 'card_id', 'merchant_id', 'merchant_category',
                                                'currency', 'country_code', 'pos_type']]) THEN 'wrong_type'
            WHEN wall_clock IS NULL THEN 'bad_timestamp'
            WHEN (body ->> 'merchant_category') NOT IN ('retail', 'food', 'travel', 'entertainment', 'online', 'atm',
                                                        'utility', 'healthcare', 'other') THEN 'unknown_category'
            WHEN NOT (isfinite(sent_amount) AND sent_amount > 0) THEN 'bad_amount' END AS reason
FROM (
    SELECT *,
           CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN TRY_CAST(payload AS JSON) END AS body,
           regexp_extract(body ->> 'timestamp',
                          '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):(\d\d))?$',
                          ['local', 'sign', 'hours', 'minutes']) AS stamp,
           TRY_CAST(stamp['local'] AS TIMESTAMP) AS wall_clock,
           TRY_CAST(body ->> 'amount' AS DOUBLE) AS sent_amount
    FROM raw_messages
)
