-- Kept variables of every file: byte-string, object and obs variables dropped, obs dimension renamed time.
WITH v AS (
    SELECT DISTINCT ON (stream_id, file_name, var_name) * FROM granule_attrs
    WHERE var_name IS NOT NULL ORDER BY stream_id, file_name, var_name, attr_id
)
SELECT stream_id, file_name, var_name, dtype,
       list_transform(dims, lambda d: CASE WHEN d = 'obs' THEN 'time' ELSE d END) AS dims
FROM v
WHERE NOT (coalesce(dtype, '') LIKE '|S%' OR coalesce(dtype, '') LIKE 'S%' OR coalesce(dtype, '') IN ('O', 'object')
           OR var_name = 'obs')
