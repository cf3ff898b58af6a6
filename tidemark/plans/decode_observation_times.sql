-- Decoded UTC time of every distinct row, from each file's units attribute (seconds since 1900 by default).
WITH rows AS (
    SELECT stream_id, file_name, row_idx, arg_min_null(time_raw, ingested_at) AS time_raw
    FROM observations GROUP BY ALL
),
units AS (
    SELECT stream_id, file_name, arg_min_null(attrs['units'], attr_id) AS units
    FROM granule_attrs WHERE var_name = 'time' GROUP BY ALL
),
parsed AS (
    SELECT r.*, u.units,
           lower(regexp_extract(u.units, '^\s*([A-Za-z]+)\s+since', 1)) AS unit,
           regexp_extract(u.units, 'since\s+([0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2})', 1) AS d,
           regexp_extract(u.units, 'since\s+[0-9-]+[ T]([0-9]{1,2}):([0-9]{1,2}):([0-9.]+)', ['h', 'm', 's']) AS hms
    FROM rows r LEFT JOIN units u USING (stream_id, file_name)
),
scaled AS (
    SELECT *,
        CASE WHEN units IS NULL THEN 1.0 ELSE CASE unit WHEN 'days' THEN 86400.0 WHEN 'hours' THEN 3600.0
            WHEN 'minutes' THEN 60.0 WHEN 'seconds' THEN 1.0 WHEN 'milliseconds' THEN 0.001
            WHEN 'microseconds' THEN 0.000001 END END AS scale,
        CASE WHEN units IS NULL THEN -2208988800.0 ELSE
            epoch(CAST(strptime(d, '%Y-%m-%d') AS TIMESTAMP))
            + coalesce(TRY_CAST(nullif(hms.h, '') AS DOUBLE), 0) * 3600
            + coalesce(TRY_CAST(nullif(hms.m, '') AS DOUBLE), 0) * 60
            + coalesce(TRY_CAST(nullif(hms.s, '') AS DOUBLE), 0) END AS epoch_s
    FROM parsed
)
SELECT stream_id, file_name, row_idx,
       CASE WHEN time_raw IS NULL OR isnan(time_raw) THEN NULL
            ELSE make_timestamp(CAST(round((time_raw * scale + epoch_s) * 1000000) AS BIGINT)) END AS time
FROM scaled
