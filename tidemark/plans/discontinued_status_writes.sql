-- Status-log rows marking each tracked stream missing from the latest inventory, written at the planning time.
WITH t AS (
    SELECT trim(instrument) || '-' || stream.method || '-' || stream.name AS stream_id
    FROM harvest_config GROUP BY ALL
),
latest AS (SELECT DISTINCT ON (reference_designator) * FROM instrument_streams ORDER BY reference_designator, fetched_at DESC),
inv AS (SELECT reference_designator || '-' || s.method || '-' || s.stream AS stream_id FROM (SELECT reference_designator, unnest(streams) AS s FROM latest))
SELECT stream_id, TIMESTAMP '2024-09-20 00:00:00' AS written_at, 'not_in_inventory' AS outcome,
       ['last_refresh', 'status'] AS set_fields, 'discontinued' AS status,
       TIMESTAMP '2024-09-20 00:00:00' AS last_refresh
FROM t WHERE stream_id NOT IN (SELECT stream_id FROM inv)
