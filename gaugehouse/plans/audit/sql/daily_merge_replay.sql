-- Plays every publish day through: each merges the newest message published up to its end.
WITH messages AS $keyed_measurements,
merges AS (
    SELECT DISTINCT ON (merge_date, station_id, measurement_type_id) *
    FROM (SELECT DISTINCT publish_date AS merge_date FROM messages)
    JOIN messages ON publish_date <= merge_date
    ORDER BY publish_time DESC, message_id DESC
), replayed AS (
    SELECT DISTINCT ON (station_id, measurement_type_id, measurement_date) *
    FROM merges
    ORDER BY merge_date DESC
)
SELECT station_id, measurement_type_id, measurement_date, newest.measurement,
       replayed.measurement AS replayed_measurement,
       CASE WHEN merge_date IS NULL THEN 'lost'
            WHEN newest.measurement IS NOT DISTINCT FROM replayed.measurement THEN 'current'
            ELSE 'stale' END AS outcome
FROM $newest_measurements AS newest
LEFT JOIN replayed USING (station_id, measurement_type_id, measurement_date)
WHERE keyed
