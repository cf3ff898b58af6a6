-- Two variables of one stream in the first half of 2016 (UTC, both ends inclusive).
WITH a AS (SELECT * FROM (__ARCHIVE__)),
o AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stream_id, file_name, row_idx ORDER BY ingested_at) AS rn
                   FROM observations) WHERE rn = 1
),
fills AS (
    SELECT stream_id, file_name, var_name, TRY_CAST(arg_min(attrs['_FillValue'], attr_id) AS DOUBLE) AS fill
    FROM granule_attrs WHERE var_name IS NOT NULL GROUP BY ALL
),
v AS (
    SELECT a.stream_id, a.file_name, a.row_idx, a.time, o.scalars FROM a JOIN o USING (stream_id, file_name, row_idx)
    WHERE a.stream_id = 'XS01HYDR-SF01B-2A-CTDPFA107-streamed-ctdpf_optode_sample'
      AND a.time >= TIMESTAMP '2016-01-01 00:00:00' AND a.time <= TIMESTAMP '2016-06-30 23:59:59.999999'
)
SELECT v.stream_id, v.file_name, v.row_idx, v.time,
       CASE WHEN isnan(v.scalars['sea_water_temperature']) OR v.scalars['sea_water_temperature'] = f1.fill THEN NULL ELSE v.scalars['sea_water_temperature'] END AS sea_water_temperature,
       CASE WHEN isnan(v.scalars['sea_water_pressure']) OR v.scalars['sea_water_pressure'] = f2.fill THEN NULL ELSE v.scalars['sea_water_pressure'] END AS sea_water_pressure
FROM v
LEFT JOIN fills f1 ON f1.stream_id = v.stream_id AND f1.file_name = v.file_name AND f1.var_name = 'sea_water_temperature'
LEFT JOIN fills f2 ON f2.stream_id = v.stream_id AND f2.file_name = v.file_name AND f2.var_name = 'sea_water_pressure'
