-- Cells of the allowed tabs, with TRUE/FALSE text read as flags.
WITH r AS (
    SELECT DISTINCT ON (row_pos) * FROM asset_rows
    WHERE lower(tab) IN ('sites', 'infrastructures', 'instruments', 'routing', 'parameters', 'arrays', 'data_products', 'vocabulary')
),
c AS (SELECT lower(tab) AS table_name, row_pos, unnest(map_keys(cells)) AS column_name, unnest(map_values(cells)) AS text FROM r)
SELECT table_name, row_pos, column_name, nullif(text, '') AS value,
       CASE WHEN column_name IN ('wp_page', 'wp_mapping') THEN NULL WHEN text = 'TRUE' THEN true WHEN text = 'FALSE' THEN false END AS flag
FROM c
