-- Identity columns of every distinct stream key.
WITH k AS (SELECT DISTINCT stream_id, string_split(stream_id, '-') AS p FROM observations)
SELECT stream_id, p[1] AS site, p[2] AS node, p[3] || '-' || p[4] AS sensor,
       array_to_string(p[1:4], '-') AS instrument_id, p[5] AS method, p[6] AS stream,
       array_to_string(p[5:], '-') AS stream_key
FROM k
