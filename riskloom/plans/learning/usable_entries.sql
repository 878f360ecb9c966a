SELECT entry_id, enqueued_at, (body ->> 'label')::DOUBLE::INT AS label,
       (body ->> '$.features[*]')::DOUBLE[] AS features,
       row_number() OVER (ORDER BY enqueued_at, entry_id) AS place
FROM (SELECT *, TRY_CAST(payload AS JSON) AS body FROM feedback_queue)
WHERE json_array_length(body, '$.features') = 21
  AND list_has_all(['UBIGINT', 'BIGINT', 'DOUBLE'], json_type(body, '$.features[*]'))
  AND json_type(body, '$.label') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
  AND TRY_CAST(body ->> 'label' AS DOUBLE) IN (0, 1)
