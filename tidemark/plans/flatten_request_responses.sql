-- Request answers as columns; error answers keep status code and reason.
WITH r AS (
    SELECT log_id, stream_id, response_json AS j, json_extract(response_json, '$.allURLs') IS NOT NULL AS ok
    FROM request_log WHERE kind = 'request'
)
SELECT log_id, stream_id,
       CASE WHEN ok THEN json_extract_string(j, '$.requestUUID') END AS request_id,
       CASE WHEN ok THEN json_extract_string(j, '$.allURLs[0]') END AS catalog_url,
       CASE WHEN ok THEN json_extract_string(j, '$.allURLs[1]') END AS download_url,
       CASE WHEN ok THEN json_extract_string(j, '$.allURLs[1]') || '/status.txt' END AS status_url,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.sizeCalculation') AS BIGINT) END AS size_bytes,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.timeCalculation') AS BIGINT) END AS time_seconds,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.request_dt') AS TIMESTAMP) END AS request_dt,
       CASE WHEN NOT ok THEN TRY_CAST(json_extract_string(j, '$.status_code') AS INTEGER) END AS status_code,
       CASE WHEN NOT ok THEN json_extract_string(j, '$.reason') END AS reason
FROM r
