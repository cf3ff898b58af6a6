-- Attempts to harvest each stream in the status log.
WITH e AS (SELECT DISTINCT event_id, stream_id, written_at, outcome FROM status_events),
n AS (
    SELECT *, CAST(count(*) FILTER (outcome IN ('no_estimate', 'request_failed', 'request_accepted', 'not_in_inventory'))
                   OVER (PARTITION BY stream_id ORDER BY written_at, event_id ROWS UNBOUNDED PRECEDING) AS INT) AS attempt
    FROM e
),
g AS (
    SELECT stream_id, attempt, min(written_at) AS started_at, last(outcome ORDER BY written_at, event_id) AS last_outcome,
           count(*) FILTER (outcome = 'still_waiting') AS n_waits, min(written_at) FILTER (outcome = 'ready') AS ready_at,
           min(written_at) FILTER (outcome = 'finalized') AS loaded_at
    FROM n WHERE attempt > 0 GROUP BY ALL
)
SELECT *, (epoch_us(ready_at) - epoch_us(started_at)) / 1e6 AS wait_seconds, (epoch_us(loaded_at) - epoch_us(ready_at)) / 1e6 AS load_seconds
FROM g
