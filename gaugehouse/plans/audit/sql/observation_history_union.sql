SELECT 'stored' AS origin, station_id, measurement_type_id, measurement_date, measurement,
       CAST(NULL AS VARCHAR) AS message_id, CAST(loaded_at || '+00' AS TIMESTAMPTZ) AS seen_at
FROM stored_measurements
UNION ALL
SELECT 'landing', station_id, measurement_type_id, measurement_date, measurement, message_id,
       publish_time
FROM $good_measurements
