-- The stations whose id has exactly one row.
SELECT id AS station_id, elevation, latitude, longitude
FROM stored_stations
QUALIFY count(id) OVER (PARTITION BY id) = 1
