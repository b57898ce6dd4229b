-- The stored minimum and maximum temperatures with a whole key and a finite value.
SELECT *
FROM stored_measurements
WHERE measurement_type_id IN ('TMIN', 'TMAX') AND station_id IS NOT NULL
  AND measurement_date IS NOT NULL AND isfinite(measurement)
