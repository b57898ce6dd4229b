-- The wide temperature rows of the relations `facts`, `stations` and `types` of the outer query.
SELECT station_id, stations.name AS station_name, elevation AS station_elevation_meters,
       latitude AS station_latitude, longitude AS station_longitude, measurement_type_id,
       types.name AS measurement_type_name, measurement_date, measurement AS measurement_celcius
FROM facts
JOIN stations ON stations.id = station_id
JOIN types ON types.id = measurement_type_id
WHERE measurement_type_id IN ('TMIN', 'TMAX')
