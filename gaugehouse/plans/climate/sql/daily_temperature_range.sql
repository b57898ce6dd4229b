SELECT station_id, measurement_date,
       min(measurement) FILTER (measurement_type_id = 'TMIN') AS tmin,
       max(measurement) FILTER (measurement_type_id = 'TMAX') AS tmax,
       tmax - tmin AS range_celsius, tmin > tmax AS reversed
FROM $temperature_readings
GROUP BY station_id, measurement_date
