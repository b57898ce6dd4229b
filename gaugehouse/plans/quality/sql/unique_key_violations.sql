SELECT 'measurement' AS model, station_id, measurement_type_id, measurement_date,
       count(*) AS n_records, count(DISTINCT [measurement]) AS n_variants
FROM stored_measurements
WHERE station_id || measurement_type_id || measurement_date IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
UNION ALL
SELECT 'station_dim', id, NULL, NULL, count(*),
       count(DISTINCT (name, elevation, latitude, longitude))
FROM stored_stations
GROUP BY id
HAVING count(id) > 1
UNION ALL
SELECT 'measurement_type_dim', NULL, id, NULL, count(*), count(DISTINCT [name])
FROM stored_types
GROUP BY id
HAVING count(id) > 1
