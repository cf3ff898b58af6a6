-- Download inventories (iris, rawdata, m2m) of every routed instrument.
WITH r AS (
    SELECT DISTINCT ON (d) trim(cells['reference_designator']) AS d, cells
    FROM asset_rows WHERE tab = 'routing' ORDER BY d, row_pos
),
f AS (
    SELECT d, coalesce(cells['iris_enabled'] = 'TRUE', false) AS enabled, contains(d, 'BOTPT') AS botpt,
           coalesce(trim(cells['rds_link']) <> '', false) AS rds FROM r
)
SELECT d AS reference_designator, 'iris' AS route FROM f WHERE enabled AND NOT botpt
UNION ALL SELECT d, 'rawdata' FROM f WHERE rds
UNION ALL SELECT d, 'm2m' FROM f WHERE botpt OR NOT enabled
