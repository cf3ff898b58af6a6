-- First event of every deployment, with times from epoch milliseconds (0 or null unknown).
WITH first AS (
    SELECT DISTINCT ON (reference_designator, deployment_number) * FROM deployment_events
    ORDER BY reference_designator, deployment_number, event_seq, event_id
)
SELECT reference_designator, deployment_number, sensor.uid AS uid, sensor.description AS description,
       sensor.owner AS owner, sensor.manufacturer AS manufacturer, latitude AS lat, longitude AS lon,
       CASE WHEN event_start_ms IS NULL OR event_start_ms = 0 THEN NULL ELSE make_timestamp(event_start_ms * 1000) END AS deployment_start,
       CASE WHEN event_stop_ms IS NULL OR event_stop_ms = 0 THEN NULL ELSE make_timestamp(event_stop_ms * 1000) END AS deployment_end
FROM first
