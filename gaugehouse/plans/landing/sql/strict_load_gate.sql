WITH messages AS (
    SELECT DISTINCT kind, message_id, publish_time,
           data IS NOT NULL AND try(decode(data)) IS NULL OR bad_field IS NOT NULL AS blocks
    FROM $judged_deliveries
), models (kind, model) AS (
    VALUES ('datatype', 'measurement_type_dim'), ('station', 'station_dim'),
           ('measurement', 'measurement')
)
SELECT model, count(message_id) AS messages, count(*) FILTER (blocks) AS blocking,
       first(message_id ORDER BY publish_time, message_id) FILTER (blocks) AS first_message_id,
       blocking > 0 AS would_stop
FROM models LEFT JOIN messages USING (kind)
GROUP BY model
