-- The temperature rows once the stored facts and stations have taken in the keyed messages.
WITH facts AS (
    SELECT * FROM $measurement_fact_merge WHERE measurement_date IS NOT NULL
    UNION ALL
    SELECT * FROM stored_measurements WHERE measurement_date IS NULL
), stations AS $station_dim_merge,
types AS (FROM stored_types)
SELECT * FROM $temperature_rows
