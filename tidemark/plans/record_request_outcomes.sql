-- The status write that each estimate and the answer to its data request lead to.
WITH r AS (SELECT *, CASE WHEN json_valid(response_json) THEN CAST(response_json AS JSON) END AS js FROM request_log),
d AS (
    SELECT *, lead(kind) OVER w AS next_kind, lead(js) OVER w AS reply, lead(requested_at) OVER w AS answered_at
    FROM r WINDOW w AS (PARTITION BY stream_id ORDER BY requested_at, log_id)
),
o AS (
    SELECT *, CASE WHEN js->>'requestUUID' IS NULL THEN 'no_estimate' WHEN next_kind = 'request' THEN
                   CASE WHEN reply->>'allURLs' IS NOT NULL THEN 'request_accepted' ELSE 'request_failed' END END AS outcome
    FROM d WHERE kind = 'estimate'
)
SELECT log_id, stream_id, CASE WHEN outcome = 'no_estimate' THEN requested_at ELSE answered_at END AS written_at, outcome,
       CASE WHEN outcome = 'no_estimate' THEN ['status']
            ELSE ['data_check', 'data_ready', 'data_response', 'requested_at', 'status'] END AS set_fields,
       CASE WHEN outcome = 'request_accepted' THEN 'pending' ELSE 'failed' END AS status,
       CASE WHEN outcome <> 'no_estimate' THEN false END AS data_ready,
       CASE WHEN outcome <> 'no_estimate' THEN outcome = 'request_accepted' END AS data_check,
       CASE WHEN outcome = 'request_accepted' THEN reply->'allURLs'->>1 END AS data_response,
       CASE WHEN outcome <> 'no_estimate' THEN CAST(reply->>'request_dt' AS TIMESTAMPTZ) END AS requested_at
FROM o WHERE outcome IS NOT NULL
