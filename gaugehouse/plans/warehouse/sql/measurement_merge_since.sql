WITH messages AS $keyed_measurements,
target AS (
    SELECT DISTINCT ON (station_id, measurement_type_id, measurement_date) *
    FROM messages
    WHERE publish_time < TIMESTAMPTZ '2024-03-25 00:00:00+00'
    ORDER BY publish_time DESC, message_id DESC
), batch AS (
    SELECT DISTINCT ON (station_id, measurement_type_id, measurement_date) *
    FROM messages
    WHERE publish_time >= TIMESTAMPTZ '2024-03-23 00:00:00+00'
    ORDER BY publish_time DESC, message_id DESC
)
SELECT station_id, measurement_type_id, measurement_date, batch.measurement,
       target.measurement AS previous_measurement,
       CASE WHEN target.message_id IS NULL THEN 'insert' ELSE 'update' END AS action,
       batch.publish_time AS version_ts
FROM batch LEFT JOIN target USING (station_id, measurement_type_id, measurement_date)
WHERE target.message_id IS NULL
   OR (batch.publish_time, batch.message_id) > (target.publish_time, target.message_id)
