-- One row per stream of each instrument's latest inventory answer, with its definition.
WITH latest AS (
    SELECT DISTINCT ON (reference_designator) * FROM instrument_streams
    ORDER BY reference_designator, fetched_at DESC
),
s AS (
    SELECT reference_designator, platform_code, mooring_code, instrument_code,
           unnest(range(0, len(streams))) AS position, streams FROM latest
),
x AS (SELECT *, streams[position + 1] AS st FROM s),
defs AS (
    SELECT DISTINCT ON (stream_name) stream_name, definition_id, stream_type, stream_content,
           list_transform(CAST(json_extract(parameters_json, '$[*].id') AS VARCHAR[]), lambda v: CAST(v AS INTEGER)) AS parameter_ids
    FROM stream_definitions ORDER BY stream_name, definition_id DESC
)
SELECT x.reference_designator || '-' || st.method || '-' || st.stream AS stream_id, x.reference_designator,
       x.platform_code, x.mooring_code, x.instrument_code, st.method, st.stream, CAST(x.position AS INTEGER) AS position,
       d.definition_id, d.stream_type, d.stream_content, coalesce(d.parameter_ids, CAST([] AS INTEGER[])) AS parameter_ids,
       st.count AS count,
       CAST(TRY_CAST(replace(st.beginTime, 'Z', '+00:00') AS TIMESTAMPTZ) AS TIMESTAMPTZ) AS begin_time,
       CAST(TRY_CAST(replace(st.endTime, 'Z', '+00:00') AS TIMESTAMPTZ) AS TIMESTAMPTZ) AS end_time
FROM x LEFT JOIN defs d ON d.stream_name = st.stream
