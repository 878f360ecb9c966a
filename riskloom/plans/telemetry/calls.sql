SELECT DISTINCT *, http_status IS DISTINCT FROM 200 AS failed FROM request_log
