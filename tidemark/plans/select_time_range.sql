-- Stored rows of every stream inside March 2018 (UTC), both ends inclusive.
SELECT stream_id, file_name, row_idx, time, time_raw FROM (__ARCHIVE__)
WHERE time >= TIMESTAMP '2018-03-01 00:00:00' AND time <= TIMESTAMP '2018-03-31 23:59:59.999999'
