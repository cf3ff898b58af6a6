-- Variables of each stream by kind: files carrying them and stored rows lacking them.
WITH a AS (SELECT * FROM (__ARCHIVE__)),
o AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stream_id, file_name, row_idx ORDER BY ingested_at) AS rn
                   FROM observations) WHERE rn = 1
),
r AS (SELECT a.stream_id, a.file_name, a.row_idx, a.file_seq, o.scalars, o.vectors FROM a JOIN o USING (stream_id, file_name, row_idx)),
k AS (
    SELECT stream_id, file_seq, 'scalar' AS kind, unnest(map_keys(scalars)) AS variable FROM r
    UNION ALL
    SELECT stream_id, file_seq, 'vector' AS kind, unnest(map_keys(vectors)) AS variable FROM r
),
totals AS (SELECT stream_id, count(*) AS n FROM a GROUP BY ALL)
SELECT k.stream_id, k.kind, k.variable, CAST(min(k.file_seq) AS INTEGER) AS first_file_seq,
       CAST(max(k.file_seq) AS INTEGER) AS last_file_seq, count(DISTINCT k.file_seq) AS files_present,
       any_value(t.n) - count(*) AS missing_rows
FROM k JOIN totals t USING (stream_id)
GROUP BY k.stream_id, k.kind, k.variable
