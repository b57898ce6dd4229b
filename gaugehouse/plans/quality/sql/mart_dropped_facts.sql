SELECT station_id, measurement_type_id, unknown_station, unknown_type, count(*) AS facts,
       min(measurement_date) AS first_date, max(measurement_date) AS last_date
FROM (
    SELECT *,
           NOT EXISTS (FROM stored_stations WHERE id = station_id) AS unknown_station,
           NOT EXISTS (FROM stored_types WHERE id = measurement_type_id) AS unknown_type
    FROM stored_measurements
)
WHERE unknown_station OR unknown_type
GROUP BY ALL
