-- Named scalar variables of every stored row; missing, NaN and declared fill values are null.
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
)
SELECT v.stream_id, v.file_name, v.row_idx, v.time,
       CASE WHEN isnan(v.scalars['sea_water_temperature']) OR v.scalars['sea_water_temperature'] = f1.fill THEN NULL ELSE v.scalars['sea_water_temperature'] END AS sea_water_temperature,
       CASE WHEN isnan(v.scalars['ph_seawater']) OR v.scalars['ph_seawater'] = f2.fill THEN NULL ELSE v.scalars['ph_seawater'] END AS ph_seawater,
       CASE WHEN isnan(v.scalars['pressure_depth']) OR v.scalars['pressure_depth'] = f3.fill THEN NULL ELSE v.scalars['pressure_depth'] END AS pressure_depth
FROM v
LEFT JOIN fills f1 ON f1.stream_id = v.stream_id AND f1.file_name = v.file_name AND f1.var_name = 'sea_water_temperature'
LEFT JOIN fills f2 ON f2.stream_id = v.stream_id AND f2.file_name = v.file_name AND f2.var_name = 'ph_seawater'
LEFT JOIN fills f3 ON f3.stream_id = v.stream_id AND f3.file_name = v.file_name AND f3.var_name = 'pressure_depth'
