-- Range still to request per tracked stream (as of 2024-09-20 UTC).
WITH cfg AS (
    SELECT DISTINCT ON (stream_id) trim(instrument) || '-' || stream.method || '-' || stream.name AS stream_id,
           harvest_options.custom_range AS cr
    FROM harvest_config ORDER BY stream_id, config_name
),
ev AS (SELECT DISTINCT ON (event_id) * FROM status_events),
st AS (
    SELECT stream_id,
        arg_max_null(end_date, (written_at, event_id)) FILTER (WHERE list_contains(set_fields, 'end_date')) AS end_date,
        arg_max_null(last_refresh, (written_at, event_id)) FILTER (WHERE list_contains(set_fields, 'last_refresh')) AS last_refresh
    FROM ev GROUP BY stream_id
),
latest AS (SELECT DISTINCT ON (reference_designator) * FROM instrument_streams ORDER BY reference_designator, fetched_at DESC),
inv AS (
    SELECT reference_designator || '-' || s.method || '-' || s.stream AS stream_id,
           min(TRY_CAST(replace(s.beginTime, 'Z', '+00:00') AS TIMESTAMPTZ)) AS begin_time,
           max(TRY_CAST(replace(s.endTime, 'Z', '+00:00') AS TIMESTAMPTZ)) AS end_time
    FROM (SELECT reference_designator, unnest(streams) AS s FROM latest) GROUP BY ALL
)
SELECT c.stream_id,
    CASE WHEN st.end_date IS NOT NULL AND st.last_refresh IS NOT NULL THEN st.end_date
         ELSE coalesce(c.cr.start, i.begin_time) END AS range_start,
    CASE WHEN st.end_date IS NOT NULL AND st.last_refresh IS NOT NULL THEN TIMESTAMPTZ '2024-09-20 00:00:00+00'
         ELSE coalesce(c.cr."end", i.end_time) END AS range_end
FROM cfg c LEFT JOIN st USING (stream_id) LEFT JOIN inv i USING (stream_id)
