WITH maxima AS (
    SELECT station_id, latitude, longitude, measurement_date AS day_, max(measurement) AS celsius
    FROM $temperature_readings JOIN $unambiguous_stations USING (station_id)
    WHERE measurement_type_id = 'TMAX' AND abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY ALL
), lacking AS (
    SELECT *
    FROM (SELECT DISTINCT station_id, latitude, longitude FROM maxima)
    JOIN $station_window_days USING (station_id)
    ANTI JOIN maxima USING (station_id, day_)
), offers AS (
    SELECT here.station_id, day_, there.station_id AS backup_station_id,
           CAST(round(2 * 6371000 * asin(least(1, sqrt(
               sin(radians(there.latitude - here.latitude) / 2) ^ 2
               + cos(radians(here.latitude)) * cos(radians(there.latitude))
                   * sin(radians(there.longitude - here.longitude) / 2) ^ 2)))) AS INT)
               AS distance_m,
           celsius AS backup_celsius
    FROM lacking AS here JOIN maxima AS there USING (day_)
)
SELECT DISTINCT ON (station_id, day_)
       station_id, day_, backup_station_id, distance_m, backup_celsius
FROM lacking LEFT JOIN (FROM offers WHERE distance_m <= 100000) USING (station_id, day_)
ORDER BY distance_m, backup_station_id
