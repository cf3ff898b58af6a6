-- Verdict, request range, refresh and discontinued flags for every tracked stream (as of 2024-09-20 UTC).
WITH cfg AS (
    SELECT DISTINCT ON (stream_id) trim(instrument) || '-' || stream.method || '-' || stream.name AS stream_id,
           harvest_options.custom_range AS cr
    FROM harvest_config ORDER BY stream_id, config_name
),
ev AS (SELECT DISTINCT ON (event_id) * FROM status_events),
st AS (
    SELECT stream_id,
        CASE WHEN bool_or(list_contains(set_fields, 'status')) THEN arg_max_null(status, (written_at, event_id)) FILTER (WHERE list_contains(set_fields, 'status')) ELSE 'unknown' END AS status,
        arg_max_null(process_status, (written_at, event_id)) FILTER (WHERE list_contains(set_fields, 'process_status')) AS process_status,
        CASE WHEN bool_or(list_contains(set_fields, 'data_ready')) THEN arg_max_null(data_ready, (written_at, event_id)) FILTER (WHERE list_contains(set_fields, 'data_ready')) ELSE false END AS data_ready,
        CASE WHEN bool_or(list_contains(set_fields, 'data_check')) THEN arg_max_null(data_check, (written_at, event_id)) FILTER (WHERE list_contains(set_fields, 'data_check')) ELSE false END AS data_check,
        arg_max_null(end_date, (written_at, event_id)) FILTER (WHERE list_contains(set_fields, 'end_date')) AS end_date,
        arg_max_null(last_refresh, (written_at, event_id)) FILTER (WHERE list_contains(set_fields, 'last_refresh')) AS last_refresh
    FROM ev GROUP BY stream_id
),
latest AS (SELECT DISTINCT ON (reference_designator) * FROM instrument_streams ORDER BY reference_designator, fetched_at DESC),
inv AS (
    SELECT reference_designator || '-' || s.method || '-' || s.stream AS stream_id,
           min(TRY_CAST(replace(s.beginTime, 'Z', '+00:00') AS TIMESTAMPTZ)) AS begin_time,
           max(TRY_CAST(replace(s.endTime, 'Z', '+00:00') AS TIMESTAMPTZ)) AS source_end
    FROM (SELECT reference_designator, unnest(streams) AS s FROM latest) GROUP BY ALL
),
j AS (
    SELECT c.stream_id, c.cr, coalesce(st.status, 'unknown') AS status, st.process_status,
           coalesce(st.data_ready, false) AS data_ready, coalesce(st.data_check, false) AS data_check,
           st.end_date, st.last_refresh, i.stream_id IS NOT NULL AS in_inventory, i.source_end, i.begin_time,
           (epoch_us(i.source_end) - epoch_us(st.end_date)) / 1000000.0 AS lag_seconds
    FROM cfg c LEFT JOIN st USING (stream_id) LEFT JOIN inv i USING (stream_id)
),
v AS (
    SELECT *,
        CASE WHEN status = 'discontinued' THEN 'skip'
             WHEN last_refresh IS NULL THEN CASE WHEN data_check THEN 'process' ELSE 'request' END
             WHEN data_check THEN 'process'
             WHEN NOT (status = 'success' AND data_ready) THEN 'stalled'
             WHEN NOT in_inventory OR source_end IS NULL THEN 'skip'
             WHEN process_status IS NULL OR process_status <> 'success' THEN 'process'
             WHEN lag_seconds IS NULL OR lag_seconds > 60 THEN 'request'
             ELSE 'skip' END AS verdict
    FROM j
)
SELECT stream_id, verdict,
    CASE WHEN verdict = 'request' THEN
        CASE WHEN end_date IS NOT NULL AND last_refresh IS NOT NULL THEN end_date ELSE coalesce(cr.start, begin_time) END END AS range_start,
    CASE WHEN verdict = 'request' THEN
        CASE WHEN end_date IS NOT NULL AND last_refresh IS NOT NULL THEN TIMESTAMPTZ '2024-09-20 00:00:00+00'
             ELSE coalesce(cr."end", source_end) END END AS range_end,
    last_refresh IS NULL AS refresh,
    NOT in_inventory AS discontinued
FROM v
