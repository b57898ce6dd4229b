SELECT id, name, elevation, latitude, longitude, CAST(1 AS BIGINT) AS rn,
       TIMESTAMP '2024-03-31 07:00:00' AS loaded_at
FROM $newest_stations
