WITH fetched AS (
    SELECT DISTINCT request_id, requested_at,
           (station_id, measurement_type_id, measurement_date) AS reading
    FROM $fetched_readings
), published AS (
    SELECT (station_id, measurement_type_id, measurement_date) AS reading, publish_time
    FROM $keyed_measurements
), judged AS (
    SELECT request_id,
           EXISTS (FROM published WHERE reading = own.reading AND publish_time < own.requested_at)
           OR EXISTS (FROM fetched WHERE reading = own.reading AND requested_at < own.requested_at)
               AS known
    FROM fetched AS own
)
SELECT request_id, run_id, station_id, count(known) AS readings,
       count(*) FILTER (known) AS known_readings, count(*) FILTER (NOT known) AS new_readings
FROM $accepted_attempts LEFT JOIN judged USING (request_id)
WHERE endpoint = 'data'
GROUP BY ALL
