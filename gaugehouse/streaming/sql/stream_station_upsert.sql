SELECT id, name, elevation, latitude, longitude, publish_time AS version_ts,
       message_id AS version_message_id
FROM $newest_stations
WHERE id IS NOT NULL
