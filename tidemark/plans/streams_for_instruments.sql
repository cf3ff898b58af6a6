-- Inventory streams of the curated instruments, whatever their type.
WITH latest AS (SELECT DISTINCT ON (reference_designator) * FROM instrument_streams ORDER BY reference_designator, fetched_at DESC),
inv AS (SELECT reference_designator, unnest(streams) AS s FROM latest),
defs AS (SELECT DISTINCT ON (stream_name) stream_name, stream_type FROM stream_definitions ORDER BY stream_name, definition_id DESC),
wanted AS (SELECT DISTINCT trim(cells['reference_designator']) AS d FROM asset_rows WHERE tab = 'instruments')
SELECT i.reference_designator || '-' || s.method || '-' || s.stream AS stream_id, i.reference_designator,
       s.method AS method, s.stream AS stream, d.stream_type
FROM inv i LEFT JOIN defs d ON d.stream_name = i.s.stream
WHERE i.reference_designator IN (SELECT d FROM wanted)
