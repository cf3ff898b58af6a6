-- Per file: time and the level 1, level 2 and daily flux product variables.
WITH v AS (
    SELECT DISTINCT ON (stream_id, file_name, var_name) * FROM granule_attrs
    WHERE var_name IS NOT NULL ORDER BY stream_id, file_name, var_name, attr_id
)
SELECT stream_id, file_name, var_name, attrs['data_product_identifier'] AS data_product_identifier
FROM v
WHERE var_name = 'time' OR coalesce(contains(attrs['data_product_identifier'], 'L1')
      OR contains(attrs['data_product_identifier'], 'L2') OR contains(attrs['data_product_identifier'], 'BOTSFLU'), false)
