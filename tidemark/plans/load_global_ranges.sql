-- The global-range sheet by position: seven typed columns.
WITH r AS (SELECT DISTINCT ON (row_pos) * FROM asset_rows WHERE tab = 'global_ranges')
SELECT row_pos,
       nullif(trim(cells['A']), '') AS reference_designator,
       TRY_CAST(nullif(trim(cells['B']), '') AS INTEGER) AS parameter_id_r,
       TRY_CAST(nullif(trim(cells['C']), '') AS INTEGER) AS parameter_id_t,
       TRY_CAST(nullif(trim(cells['D']), '') AS DOUBLE) AS global_range_min,
       TRY_CAST(nullif(trim(cells['E']), '') AS DOUBLE) AS global_range_max,
       TRY_CAST(nullif(trim(cells['F']), '') AS INTEGER) AS data_level,
       nullif(trim(cells['G']), '') AS units
FROM r
