-- Latest write of each status field per stream, explicit nulls included.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM status_events),
named AS (
    SELECT *, (written_at, event_id) AS ord FROM ev
)
SELECT stream_id,
    CASE WHEN bool_or(list_contains(set_fields, 'status')) THEN arg_max_null(status, ord) FILTER (WHERE list_contains(set_fields, 'status')) ELSE 'unknown' END AS status,
    arg_max_null(process_status, ord) FILTER (WHERE list_contains(set_fields, 'process_status')) AS process_status,
    CASE WHEN bool_or(list_contains(set_fields, 'data_ready')) THEN arg_max_null(data_ready, ord) FILTER (WHERE list_contains(set_fields, 'data_ready')) ELSE false END AS data_ready,
    CASE WHEN bool_or(list_contains(set_fields, 'data_check')) THEN arg_max_null(data_check, ord) FILTER (WHERE list_contains(set_fields, 'data_check')) ELSE false END AS data_check,
    arg_max_null(data_response, ord) FILTER (WHERE list_contains(set_fields, 'data_response')) AS data_response,
    arg_max_null(cloud_location, ord) FILTER (WHERE list_contains(set_fields, 'cloud_location')) AS cloud_location,
    arg_max_null(requested_at, ord) FILTER (WHERE list_contains(set_fields, 'requested_at')) AS requested_at,
    arg_max_null(processed_at, ord) FILTER (WHERE list_contains(set_fields, 'processed_at')) AS processed_at,
    arg_max_null(start_date, ord) FILTER (WHERE list_contains(set_fields, 'start_date')) AS start_date,
    arg_max_null(end_date, ord) FILTER (WHERE list_contains(set_fields, 'end_date')) AS end_date,
    arg_max_null(last_refresh, ord) FILTER (WHERE list_contains(set_fields, 'last_refresh')) AS last_refresh,
    max(written_at) AS last_written
FROM named GROUP BY stream_id
