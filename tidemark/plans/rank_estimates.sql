-- Estimates split into accepted and refused; accepted ranked by inventory row count, smallest first.
WITH e AS (
    SELECT log_id, stream_id, json_extract_string(response_json, '$.requestUUID') AS request_id
    FROM request_log WHERE kind = 'estimate'
),
latest AS (SELECT DISTINCT ON (reference_designator) * FROM instrument_streams ORDER BY reference_designator, fetched_at DESC),
inv AS (
    SELECT reference_designator || '-' || s.method || '-' || s.stream AS stream_id, max(s.count) AS count
    FROM (SELECT reference_designator, unnest(streams) AS s FROM latest) GROUP BY ALL
),
j AS (SELECT e.*, e.request_id IS NOT NULL AS accepted, i.count FROM e LEFT JOIN inv i USING (stream_id))
SELECT log_id, stream_id, request_id, accepted, count,
       CASE WHEN accepted THEN CAST(row_number() OVER (PARTITION BY accepted ORDER BY count ASC NULLS LAST, stream_id, log_id) AS INTEGER) END AS rank
FROM j
