WITH marked AS (
    SELECT *, (name, elevation, latitude, longitude) AS state,
           state IS DISTINCT FROM lag(state) OVER (
               PARTITION BY id ORDER BY publish_time, message_id) AS starts
    FROM $good_stations
    WHERE id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY id ORDER BY publish_time, message_id)
                  AS version_no
    FROM marked
)
SELECT id, version_no, name, elevation, latitude, longitude, min(publish_time) AS valid_from,
       lead(min(publish_time)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
       count(*) AS messages
FROM numbered
GROUP BY id, version_no, name, elevation, latitude, longitude
