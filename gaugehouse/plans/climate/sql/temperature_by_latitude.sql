SELECT CASE WHEN abs(station_latitude) <= 90 THEN CAST(floor(station_latitude) AS INT) END
           AS latitude_band,
       measurement_type_id, count(*) AS readings, count(DISTINCT station_id) AS stations,
       avg(measurement_celcius) AS avg_celsius,
       avg(station_elevation_meters) FILTER (isfinite(station_elevation_meters)) AS avg_elevation
FROM $temperature_mart_rebuild
WHERE isfinite(measurement_celcius)
GROUP BY ALL
