-- One row per parameter id: values of its last occurrence, position of its first.
WITH e AS (
    SELECT definition_id, unnest(range(0, CAST(json_array_length(parameters_json) AS BIGINT))) AS position, parameters_json AS j
    FROM stream_definitions
),
p AS (SELECT definition_id, position, json_extract(j, '$[' || position || ']') AS x FROM e),
f AS (
    SELECT row_number() OVER (ORDER BY definition_id, position) - 1 AS source_pos,
           TRY_CAST(json_extract_string(x, '$.id') AS INTEGER) AS pid,
           CASE WHEN json_extract_string(x, '$.name') = 'pressure_depth' THEN 'pressure' ELSE json_extract_string(x, '$.name') END AS name,
           json_extract_string(x, '$.display_name') AS parameter_name,
           json_extract_string(x, '$.netcdf_name') AS netcdf_name,
           CASE WHEN json_type(x, '$.unit') = 'OBJECT' THEN json_extract_string(x, '$.unit.value') END AS unit,
           TRY_CAST(json_extract_string(x, '$.data_level') AS INTEGER) AS data_level,
           CASE WHEN json_type(x, '$.data_product_type') = 'OBJECT' THEN json_extract_string(x, '$.data_product_type.value') END AS data_product_type,
           json_extract_string(x, '$.data_product_identifier') AS data_product_identifier
    FROM p
)
SELECT pid, arg_max_null(name, source_pos) AS name, arg_max_null(parameter_name, source_pos) AS parameter_name,
       arg_max_null(netcdf_name, source_pos) AS netcdf_name, arg_max_null(unit, source_pos) AS unit,
       arg_max_null(data_level, source_pos) AS data_level, arg_max_null(data_product_type, source_pos) AS data_product_type,
       arg_max_null(data_product_identifier, source_pos) AS data_product_identifier, min(source_pos) AS first_position
FROM f WHERE pid IS NOT NULL GROUP BY pid
