-- Every data request mapped to the earliest request sharing (stream, refresh, month or minute).
WITH r AS (
    SELECT log_id, stream_id, refresh, requested_at,
           CASE WHEN refresh THEN date_trunc('month', requested_at) ELSE date_trunc('minute', requested_at) END AS key_start
    FROM request_log WHERE kind = 'request'
),
o AS (SELECT stream_id, refresh, key_start, arg_min(log_id, (requested_at, log_id)) AS original_log_id FROM r GROUP BY ALL)
SELECT r.log_id, r.stream_id, r.key_start, o.original_log_id, r.log_id <> o.original_log_id AS reused
FROM r JOIN o USING (stream_id, refresh, key_start)
