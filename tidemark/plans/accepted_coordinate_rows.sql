-- Observation rows of every file whose first landing has no missing time and that has no missing dimension label.
WITH first_landing AS (
    SELECT stream_id, file_name, min(ingested_at) AS ingested_at FROM observations GROUP BY ALL
),
bad_time AS (
    SELECT DISTINCT stream_id, file_name FROM observations JOIN first_landing USING (stream_id, file_name, ingested_at)
    WHERE time_raw IS NULL OR isnan(time_raw)
),
bad_coord AS (
    SELECT DISTINCT stream_id, file_name FROM granule_attrs
    WHERE coord_values IS NOT NULL AND len(list_filter(coord_values, lambda x: x IS NULL)) > 0
)
SELECT o.* FROM observations o
WHERE NOT EXISTS (SELECT 1 FROM bad_time b WHERE b.stream_id = o.stream_id AND b.file_name = o.file_name)
  AND NOT EXISTS (SELECT 1 FROM bad_coord c WHERE c.stream_id = o.stream_id AND c.file_name = o.file_name)
