-- Variable attributes with lists joined, Celsius fixed, ancillary variables spaced and default long names.
WITH v AS (
    SELECT attr_id, stream_id, file_name, var_name,
           map_concat(
               map_from_entries(list_filter(map_entries(coalesce(attrs, MAP {})),
                                            lambda e: NOT list_contains(map_keys(coalesce(list_attrs, MAP {})), e.key))),
               map_from_entries(list_transform(map_entries(coalesce(list_attrs, MAP {})),
                                               lambda e: {'key': e.key, 'value': array_to_string(e.value, ',')}))) AS m
    FROM granule_attrs WHERE var_name IS NOT NULL
),
c AS (
    SELECT attr_id, stream_id, file_name, var_name,
           map_from_entries(list_transform(map_entries(m), lambda e: {'key': e.key, 'value':
               CASE WHEN e.key = 'units' AND e.value = 'ºC' THEN 'degree_C'
                    WHEN e.key = 'ancillary_variables' THEN replace(e.value, ',', ' ') ELSE e.value END})) AS m
    FROM v
),
d AS (
    SELECT *, CASE WHEN var_name = 'id' THEN 'Observation unique id' WHEN var_name = 'deployment' THEN 'Deployment Number'
                   WHEN var_name = 'obs' THEN 'Observation' WHEN var_name = 'lon' THEN 'Location Longitude'
                   WHEN var_name = 'lat' THEN 'Location Latitude' WHEN contains(var_name, 'qc_results') THEN 'QC Checks Results'
                   WHEN contains(var_name, 'qc_executed') THEN 'QC Checks Executed' END AS dflt
    FROM c
)
SELECT attr_id, stream_id, file_name, var_name,
       CASE WHEN NOT list_contains(map_keys(m), 'long_name') AND dflt IS NOT NULL
            THEN map_concat(m, MAP {'long_name': dflt}) ELSE m END AS attrs
FROM d
