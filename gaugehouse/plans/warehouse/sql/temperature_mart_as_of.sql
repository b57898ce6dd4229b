WITH messages AS (
    SELECT *
    FROM $judged_deliveries
    WHERE reason IS NULL AND publish_time <= TIMESTAMPTZ '2024-03-12 05:15:00+00'
), facts AS (
    SELECT DISTINCT ON (station_id, measurement_type_id, measurement_date)
           fields['station'] AS station_id, fields['datatype'] AS measurement_type_id,
           day AS measurement_date, numbers['value'] AS measurement
    FROM messages
    WHERE kind = 'measurement' AND day IS NOT NULL
    ORDER BY publish_time DESC, message_id DESC
), stations AS (
    SELECT DISTINCT ON (id) fields['id'] AS id, fields['name'] AS name,
           numbers['elevation'] AS elevation, numbers['latitude'] AS latitude,
           numbers['longitude'] AS longitude
    FROM messages
    WHERE kind = 'station'
    ORDER BY publish_time DESC, message_id DESC
), types AS (
    SELECT fields['id'] AS id, last(fields['name'] ORDER BY publish_time, message_id) AS name
    FROM messages
    WHERE kind = 'datatype'
    GROUP BY id
    UNION VALUES ('TMAX', 'Maximum Temperature'), ('TMIN', 'Minimum Temperature')
)
SELECT * FROM $temperature_rows
