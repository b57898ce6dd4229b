SELECT station_id, measurement_type_id, measurement_date, measurement, publish_time AS version_ts,
       message_id AS version_message_id
FROM $newest_measurements
WHERE keyed
