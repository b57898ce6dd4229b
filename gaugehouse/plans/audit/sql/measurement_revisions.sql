WITH changes AS (
    SELECT *, lag(measurement) OVER history AS previous_measurement
    FROM $keyed_measurements
    WINDOW history AS (
        PARTITION BY station_id, measurement_type_id, measurement_date
        ORDER BY publish_time, message_id)
    QUALIFY row_number() OVER history > 1 AND measurement IS DISTINCT FROM previous_measurement
)
SELECT station_id, measurement_type_id, measurement_date,
       row_number() OVER (
           PARTITION BY station_id, measurement_type_id, measurement_date
           ORDER BY publish_time, message_id) AS revision_no,
       message_id, publish_time, previous_measurement, measurement
FROM changes
