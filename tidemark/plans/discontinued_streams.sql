-- Tracked streams missing from the latest inventory, with their first configuration name.
WITH t AS (
    SELECT trim(instrument) || '-' || stream.method || '-' || stream.name AS stream_id, min(config_name) AS config_name
    FROM harvest_config GROUP BY ALL
),
latest AS (SELECT DISTINCT ON (reference_designator) * FROM instrument_streams ORDER BY reference_designator, fetched_at DESC),
inv AS (SELECT reference_designator || '-' || s.method || '-' || s.stream AS stream_id FROM (SELECT reference_designator, unnest(streams) AS s FROM latest))
SELECT stream_id, config_name FROM t WHERE stream_id NOT IN (SELECT stream_id FROM inv)
