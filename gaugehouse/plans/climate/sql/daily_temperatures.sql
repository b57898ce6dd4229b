-- One temperature per station, type and date.
SELECT station_id, measurement_type_id, measurement_date, avg(measurement) AS celsius
FROM $temperature_readings
GROUP BY ALL
