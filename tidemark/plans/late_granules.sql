-- Accepted files that landed after an earlier-landed file of the stream ending later than their start.
WITH a AS (SELECT * FROM (__ARCHIVE__)),
accepted AS (SELECT DISTINCT stream_id, file_name FROM a),
landing AS (
    SELECT o.stream_id, o.file_name, min(o.ingested_at) AS landed_at FROM observations o
    JOIN accepted USING (stream_id, file_name) GROUP BY ALL
),
first_copy AS (
    SELECT o.stream_id, o.file_name, o.time_raw FROM observations o JOIN landing l
      ON o.stream_id = l.stream_id AND o.file_name = l.file_name AND o.ingested_at = l.landed_at
),
span AS (
    SELECT stream_id, file_name,
           min(make_timestamp(CAST(round((time_raw - 2208988800) * 1000000) AS BIGINT))) AS file_start,
           max(make_timestamp(CAST(round((time_raw - 2208988800) * 1000000) AS BIGINT))) AS file_end
    FROM first_copy GROUP BY ALL
),
f AS (SELECT * FROM landing JOIN span USING (stream_id, file_name))
SELECT x.stream_id, x.file_name, x.landed_at, x.file_start, max(y.file_end) AS prior_end
FROM f x JOIN f y ON x.stream_id = y.stream_id AND y.landed_at < x.landed_at
GROUP BY x.stream_id, x.file_name, x.landed_at, x.file_start
HAVING max(y.file_end) > x.file_start
