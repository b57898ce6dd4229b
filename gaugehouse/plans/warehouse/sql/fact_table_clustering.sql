SELECT measurement_date, count(*) AS facts, count(*) - count(measurement) AS null_values,
       count(DISTINCT station_id) AS stations, count(DISTINCT measurement_type_id) AS types,
       min(station_id) AS first_station_id, max(station_id) AS last_station_id,
       max(loaded_at) AS last_loaded_at
FROM stored_measurements
GROUP BY measurement_date
