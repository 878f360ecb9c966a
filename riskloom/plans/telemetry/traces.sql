-- uses: calls
SELECT log_id,
       [{'name': if(json_type(item, '$.name') = 'VARCHAR', json_extract_string(item, '$.name'), ''),
         'ms': if(json_type(item, '$.dur') IN ('UBIGINT', 'BIGINT', 'DOUBLE'),
                  json_extract_string(item, '$.dur')::DOUBLE / 1000, 0)}
        FOR item IN json_extract(trace, '$[*]')] AS trace_events,
       [item FOR item IN trace_events IF ends_with(item.name, '_kernel_time')] AS kernels
FROM (SELECT log_id, TRY_CAST(profile_trace AS JSON) AS trace FROM calls)
WHERE json_type(trace) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(trace, '$[*]'))
