-- Each inventory stream's distinct known parameter ids, with names from the deduplicated parameter table.
WITH e AS (
    SELECT definition_id, unnest(range(0, CAST(json_array_length(parameters_json) AS BIGINT))) AS position, parameters_json AS j
    FROM stream_definitions
),
p AS (SELECT definition_id, position, json_extract(j, '$[' || position || ']') AS x FROM e),
f AS (
    SELECT row_number() OVER (ORDER BY definition_id, position) - 1 AS source_pos,
           TRY_CAST(json_extract_string(x, '$.id') AS INTEGER) AS pid,
           CASE WHEN json_extract_string(x, '$.name') = 'pressure_depth' THEN 'pressure' ELSE json_extract_string(x, '$.name') END AS name,
           json_extract_string(x, '$.display_name') AS parameter_name
    FROM p
),
params AS (
    SELECT pid, arg_max_null(name, source_pos) AS name, arg_max_null(parameter_name, source_pos) AS parameter_name,
           min(source_pos) AS first_position
    FROM f WHERE pid IS NOT NULL GROUP BY pid
),
latest AS (SELECT DISTINCT ON (reference_designator) * FROM instrument_streams ORDER BY reference_designator, fetched_at DESC),
inv AS (SELECT reference_designator, unnest(streams) AS s FROM latest),
defs AS (
    SELECT DISTINCT ON (stream_name) stream_name,
           list_transform(CAST(json_extract(parameters_json, '$[*].id') AS VARCHAR[]), lambda v: CAST(v AS INTEGER)) AS ids
    FROM stream_definitions ORDER BY stream_name, definition_id DESC
),
ids AS (
    SELECT DISTINCT i.reference_designator || '-' || i.s.method || '-' || i.s.stream AS stream_id,
           i.s.method || '-' || i.s.stream AS stream_key, unnest(d.ids) AS pid
    FROM inv i JOIN defs d ON d.stream_name = i.s.stream
)
SELECT ids.stream_id, ids.stream_key, ids.pid, p.name, p.parameter_name, p.first_position AS param_order
FROM ids JOIN params p USING (pid)
