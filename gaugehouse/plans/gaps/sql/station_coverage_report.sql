SELECT id AS station_id, min(measurement_date) AS first_date, max(measurement_date) AS last_date,
       CAST(count(DISTINCT measurement_date) AS INT) AS days_reported,
       days_reported / (DATE '2024-02-18' - first_date + 1) AS coverage,
       CAST(DATE '2024-02-18' - last_date AS INT) AS days_silent,
       last_date IS NULL OR last_date < DATE '2024-02-11' AS dormant
FROM stored_stations
LEFT JOIN stored_measurements ON station_id = id AND measurement_date <= DATE '2024-02-18'
WHERE id IS NOT NULL
GROUP BY id
