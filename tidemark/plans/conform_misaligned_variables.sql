-- Files carrying a variable in the other shape than its first appearance; their stored rows are nulled.
WITH a AS (SELECT * FROM (__ARCHIVE__)),
o AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stream_id, file_name, row_idx ORDER BY ingested_at) AS rn
                   FROM observations) WHERE rn = 1
),
r AS (SELECT a.stream_id, a.file_name, a.file_seq, o.scalars, o.vectors FROM a JOIN o USING (stream_id, file_name, row_idx)),
k AS (
    SELECT DISTINCT stream_id, file_name, file_seq, 'scalar' AS kind, unnest(map_keys(scalars)) AS variable FROM r
    UNION
    SELECT DISTINCT stream_id, file_name, file_seq, 'vector' AS kind, unnest(map_keys(vectors)) AS variable FROM r
),
incoming AS (SELECT stream_id, file_name, file_seq, variable, min(kind) AS incoming_kind FROM k GROUP BY ALL),
stored AS (SELECT stream_id, variable, arg_min(incoming_kind, file_seq) AS stored_kind FROM incoming GROUP BY ALL),
n AS (SELECT stream_id, file_name, count(*) AS rows_nulled FROM a GROUP BY ALL)
SELECT i.stream_id, i.file_name, i.variable, s.stored_kind, i.incoming_kind, n.rows_nulled
FROM incoming i JOIN stored s USING (stream_id, variable) JOIN n USING (stream_id, file_name)
WHERE i.incoming_kind <> s.stored_kind
