WITH facts AS $measurement_fact_merge,
     stations AS $station_dim_merge,
     types AS $measurement_type_dim_rebuild,
     temperature AS $temperature_rows
SELECT test AS report, model, CAST(NULL AS DOUBLE) AS station_elevation_meters, row_count, failures,
       CAST(NULL AS DOUBLE) AS avg_celsius
FROM $key_test_results
UNION ALL
SELECT 'chart', 'temperature', station_elevation_meters, count(*), NULL, avg(measurement_celcius)
FROM temperature
WHERE isfinite(measurement_celcius)
GROUP BY station_elevation_meters
