SELECT *, count(*) OVER same_key - 1 AS rows_removed
FROM stored_measurements
WHERE station_id || measurement_type_id || measurement_date IS NOT NULL
WINDOW same_key AS (PARTITION BY station_id, measurement_type_id, measurement_date)
QUALIFY row_number() OVER (same_key ORDER BY loaded_at DESC, measurement DESC NULLS LAST) = 1
