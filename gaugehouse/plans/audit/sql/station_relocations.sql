WITH moved AS (
    SELECT *, lag(latitude) OVER history AS old_latitude,
           lag(longitude) OVER history AS old_longitude
    FROM $good_stations
    WHERE id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
    WINDOW history AS (PARTITION BY id ORDER BY publish_time, message_id)
    QUALIFY latitude <> old_latitude OR longitude <> old_longitude
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY publish_time, message_id) AS move_no,
       publish_time AS noticed_at, latitude, longitude,
       CAST(round(2 * 6371000 * asin(least(1, sqrt(
           sin(radians(latitude - old_latitude) / 2) ^ 2
           + cos(radians(old_latitude)) * cos(radians(latitude))
               * sin(radians(longitude - old_longitude) / 2) ^ 2)))) AS INT) AS distance_m
FROM moved
