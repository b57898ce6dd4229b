WITH ranked AS (
    SELECT *, publish_date = DATE '2024-02-21' AS withdrawn, row_number() OVER (
        PARTITION BY station_id, measurement_type_id, measurement_date
        ORDER BY publish_time DESC, message_id DESC) AS age
    FROM $keyed_measurements
), remaining AS (
    SELECT *
    FROM ranked
    WHERE NOT withdrawn
    QUALIFY age = min(age) OVER (PARTITION BY station_id, measurement_type_id, measurement_date)
)
SELECT station_id, measurement_type_id, measurement_date,
       CASE WHEN remaining.age IS NOT NULL THEN 'earlier_message'
            WHEN stored.loaded_at IS NOT NULL THEN 'stored_value'
            ELSE 'deleted' END AS action,
       ranked.measurement AS withdrawn_measurement,
       CASE action WHEN 'earlier_message' THEN remaining.measurement ELSE stored.measurement END
           AS measurement
FROM ranked
LEFT JOIN remaining USING (station_id, measurement_type_id, measurement_date)
LEFT JOIN stored_measurements AS stored USING (station_id, measurement_type_id, measurement_date)
WHERE ranked.age = 1 AND ranked.withdrawn
