WITH batch AS (
    SELECT station_id, measurement_type_id, measurement_date, measurement,
           TIMESTAMP '2024-03-31 07:00:00' AS loaded_at
    FROM $newest_measurements
)
SELECT batch.*
FROM batch LEFT JOIN stored_measurements USING (station_id, measurement_type_id, measurement_date)
UNION ALL
SELECT *
FROM stored_measurements ANTI JOIN batch USING (station_id, measurement_type_id, measurement_date)
