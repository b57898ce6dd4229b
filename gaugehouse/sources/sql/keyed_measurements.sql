-- Each good measurement message with its whole key, once.
SELECT DISTINCT *
FROM $good_measurements
WHERE station_id IS NOT NULL AND measurement_type_id IS NOT NULL AND measurement_date IS NOT NULL
