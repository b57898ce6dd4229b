WITH RECURSIVE placed AS (
    SELECT * FROM stored_stations WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
), links AS (
    SELECT here.id AS a, there.id AS b
    FROM placed AS here
    JOIN placed AS there
        ON here.id <> there.id AND there.latitude BETWEEN here.latitude - 1 AND here.latitude + 1
    WHERE round(2 * 6371000 * asin(least(1, sqrt(
        sin(radians(there.latitude - here.latitude) / 2) ^ 2
        + cos(radians(here.latitude)) * cos(radians(there.latitude))
            * sin(radians(there.longitude - here.longitude) / 2) ^ 2)))) <= 150
), reached (station_id, other) AS (
    SELECT id, id FROM stored_stations WHERE id IS NOT NULL
    UNION
    SELECT station_id, b FROM reached JOIN links ON a = other
)
SELECT station_id, min(other) AS site_id, count(DISTINCT other) AS site_size
FROM reached
GROUP BY station_id
