SELECT 'measurement' AS model,
       concat_ws(',',
           CASE WHEN station_id IS NULL THEN 'station_id' END,
           CASE WHEN measurement_type_id IS NULL THEN 'measurement_type_id' END,
           CASE WHEN measurement_date IS NULL THEN 'measurement_date' END) AS null_columns,
       station_id, measurement_type_id, measurement_date, measurement, NULL AS name, loaded_at
FROM stored_measurements
WHERE null_columns <> ''
UNION ALL
SELECT 'station_dim', 'id', NULL, NULL, NULL, NULL, name, loaded_at
FROM stored_stations
WHERE id IS NULL
UNION ALL
SELECT 'measurement_type_dim', 'id', NULL, NULL, NULL, NULL, name, loaded_at
FROM stored_types
WHERE id IS NULL
