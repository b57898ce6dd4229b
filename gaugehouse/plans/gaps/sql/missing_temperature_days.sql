WITH wanted AS (
    SELECT DISTINCT station_id, day_, unnest(['TMIN', 'TMAX']) AS measurement_type_id
    FROM $station_window_days
    WHERE station_id IN (
        SELECT station_id FROM stored_measurements WHERE measurement_type_id IN ('TMIN', 'TMAX'))
)
SELECT *, EXISTS (
    FROM stored_measurements WHERE station_id = wanted.station_id AND measurement_date = day_
) AS hidden
FROM wanted
WHERE NOT EXISTS (
    FROM stored_measurements
    WHERE station_id = wanted.station_id AND measurement_date = day_
      AND measurement_type_id = wanted.measurement_type_id AND isfinite(measurement))
