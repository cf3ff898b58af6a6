-- Site, infrastructure and instrument asset rows whose designator starts with each stream's keys.
WITH latest AS (SELECT DISTINCT ON (reference_designator) * FROM instrument_streams ORDER BY reference_designator, fetched_at DESC),
inv AS (
    SELECT reference_designator || '-' || s.method || '-' || s.stream AS stream_id, platform_code,
           platform_code || '-' || mooring_code AS infra_key, reference_designator
    FROM (SELECT *, unnest(streams) AS s FROM latest)
),
assets AS (
    SELECT DISTINCT ON (row_pos) tab, row_pos, trim(cells['reference_designator']) AS d, cells['name'] AS name
    FROM asset_rows WHERE tab IN ('sites', 'infrastructures', 'instruments')
)
SELECT i.stream_id,
    (SELECT arg_min(a.d, a.row_pos) FROM assets a WHERE a.tab = 'sites' AND starts_with(a.d, i.platform_code)) AS site_rd,
    (SELECT arg_min_null(a.name, a.row_pos) FROM assets a WHERE a.tab = 'sites' AND starts_with(a.d, i.platform_code)) AS site_name,
    (SELECT arg_min(a.d, a.row_pos) FROM assets a WHERE a.tab = 'infrastructures' AND starts_with(a.d, i.infra_key)) AS infra_rd,
    (SELECT count(*) FROM assets a WHERE a.tab = 'infrastructures' AND starts_with(a.d, i.infra_key)) AS infra_matches,
    (SELECT arg_min(a.d, a.row_pos) FROM assets a WHERE a.tab = 'instruments' AND starts_with(a.d, i.reference_designator)) AS instrument_rd
FROM inv i
