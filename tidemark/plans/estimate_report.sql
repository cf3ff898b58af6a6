-- Readable size and duration of every estimate, or the refusal message.
WITH e AS (
    SELECT log_id, response_json AS j,
           json_extract_string(response_json, '$.requestUUID') AS rid,
           TRY_CAST(json_extract_string(response_json, '$.sizeCalculation') AS DOUBLE) / 1048576.0 AS mb,
           TRY_CAST(json_extract_string(response_json, '$.timeCalculation') AS DOUBLE) AS t
    FROM request_log WHERE kind = 'estimate'
),
v AS (
    SELECT *, CASE WHEN t < 60 THEN t WHEN t < 3600 THEN floor(t / 60) ELSE floor(t / 3600) END AS tv FROM e
)
SELECT log_id,
       CASE WHEN rid IS NOT NULL THEN CASE WHEN mb >= 1024 THEN mb / 1024 ELSE mb END END AS size_value,
       CASE WHEN rid IS NOT NULL THEN CASE WHEN mb >= 1024 THEN 'GB' ELSE 'MB' END END AS size_unit,
       CASE WHEN rid IS NOT NULL THEN CAST(tv AS BIGINT) END AS time_value,
       CASE WHEN rid IS NOT NULL AND t IS NOT NULL THEN
           CASE WHEN t < 60 THEN 'Seconds' WHEN t < 3600 THEN CASE WHEN tv = 1 THEN 'Minute' ELSE 'Minutes' END
                ELSE CASE WHEN tv = 1 THEN 'Hour' ELSE 'Hours' END END END AS time_unit,
       CASE WHEN rid IS NULL THEN json_extract_string(j, '$.message.status') END AS message
FROM v
