SELECT station_elevation_meters, avg(measurement_celcius) AS avg_celsius, count(*) AS readings,
       count(DISTINCT station_id) AS stations
FROM $temperature_mart_rebuild
WHERE isfinite(measurement_celcius)
GROUP BY ALL
