-- Parameter elements of every stream definition, with unit and product type unwrapped from objects.
WITH e AS (
    SELECT definition_id, unnest(range(0, CAST(json_array_length(parameters_json) AS BIGINT))) AS position, parameters_json AS j
    FROM stream_definitions
),
p AS (SELECT definition_id, position, json_extract(j, '$[' || position || ']') AS x FROM e)
SELECT definition_id, CAST(position AS INTEGER) AS position,
       TRY_CAST(json_extract_string(x, '$.id') AS INTEGER) AS pid,
       CASE WHEN json_extract_string(x, '$.name') = 'pressure_depth' THEN 'pressure' ELSE json_extract_string(x, '$.name') END AS name,
       json_extract_string(x, '$.display_name') AS parameter_name,
       json_extract_string(x, '$.netcdf_name') AS netcdf_name,
       json_extract_string(x, '$.standard_name') AS standard_name,
       json_extract_string(x, '$.description') AS description,
       CASE WHEN json_type(x, '$.unit') = 'OBJECT' THEN json_extract_string(x, '$.unit.value') END AS unit,
       TRY_CAST(json_extract_string(x, '$.data_level') AS INTEGER) AS data_level,
       CASE WHEN json_type(x, '$.data_product_type') = 'OBJECT' THEN json_extract_string(x, '$.data_product_type.value') END AS data_product_type,
       json_extract_string(x, '$.data_product_identifier') AS data_product_identifier
FROM p
