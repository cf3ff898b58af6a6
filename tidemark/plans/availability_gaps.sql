-- Runs of consecutive empty UTC days inside each stream's covered period.
WITH rows AS (
    SELECT stream_id, arg_min_null(time_raw, ingested_at) AS time_raw
    FROM observations GROUP BY stream_id, file_name, row_idx
),
days AS (
    SELECT DISTINCT stream_id, CAST(floor(CAST(round((time_raw - 2208988800) * 1000000) AS BIGINT) / 86400000000) AS BIGINT) AS d
    FROM rows WHERE time_raw IS NOT NULL AND NOT isnan(time_raw)
),
bounds AS (SELECT stream_id, min(d) AS lo, max(d) AS hi FROM days GROUP BY ALL),
grid AS (SELECT stream_id, unnest(range(lo, hi + 1)) AS d FROM bounds),
empty AS (SELECT g.stream_id, g.d FROM grid g LEFT JOIN days x USING (stream_id, d) WHERE x.d IS NULL),
runs AS (SELECT stream_id, d, d - row_number() OVER (PARTITION BY stream_id ORDER BY d) AS grp FROM empty)
SELECT stream_id, make_timestamp(min(d) * 86400000000) AS gap_start, make_timestamp((max(d) + 1) * 86400000000) AS gap_end,
       max(d) - min(d) + 1 AS days
FROM runs GROUP BY stream_id, grp
