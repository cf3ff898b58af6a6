-- Every curated instrument with the sorted inventory streams under its designator.
WITH inst AS (
    SELECT DISTINCT ON (d) trim(cells['reference_designator']) AS d,
           nullif(trim(cells['instrument_name']), '') AS instrument_name, nullif(trim(cells['group_code']), '') AS group_code
    FROM asset_rows WHERE tab = 'instruments' AND cells['reference_designator'] IS NOT NULL ORDER BY d, row_pos
),
latest AS (SELECT DISTINCT ON (reference_designator) * FROM instrument_streams ORDER BY reference_designator, fetched_at DESC),
inv AS (SELECT DISTINCT reference_designator || '-' || s.method || '-' || s.stream AS stream_id
        FROM (SELECT reference_designator, unnest(streams) AS s FROM latest))
SELECT i.d AS reference_designator, i.instrument_name, i.group_code,
       coalesce(list_sort(list(DISTINCT v.stream_id) FILTER (WHERE v.stream_id IS NOT NULL)), CAST([] AS VARCHAR[])) AS stream_ids,
       CAST(count(DISTINCT v.stream_id) AS INTEGER) AS stream_count
FROM inst i LEFT JOIN inv v ON starts_with(v.stream_id, i.d || '-')
GROUP BY i.d, i.instrument_name, i.group_code
