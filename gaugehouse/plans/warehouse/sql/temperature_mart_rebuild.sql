WITH facts AS (FROM stored_measurements),
     stations AS (FROM stored_stations),
     types AS (FROM stored_types)
SELECT *, TIMESTAMP '2024-02-18 08:00:00' AS loaded_at FROM $temperature_rows
