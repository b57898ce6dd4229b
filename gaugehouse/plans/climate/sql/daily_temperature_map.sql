WITH points AS (
    SELECT *, CAST(unnest(range(-360, 360)) / 2 AS DOUBLE) AS grid_longitude
    FROM (
        SELECT *, (round(2 * latitude) + unnest([-1, 0, 1])) / 2 AS grid_latitude
        FROM $unambiguous_stations
        WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    )
    WHERE abs(grid_latitude) <= 90
), distances AS (
    SELECT station_id, grid_latitude, grid_longitude, round(2 * 6371000 * asin(least(1, sqrt(
        sin(radians(grid_latitude - latitude) / 2) ** 2
        + cos(radians(latitude)) * cos(radians(grid_latitude))
            * sin(radians(grid_longitude - longitude) / 2) ** 2)))) AS distance
    FROM points
)
SELECT measurement_date, measurement_type_id, grid_latitude, grid_longitude, count(*) AS stations,
       weighted_avg(celsius, 1 / greatest(distance, 1) ** 2) AS celsius
FROM $daily_temperatures JOIN distances USING (station_id)
WHERE distance <= 50000
GROUP BY ALL
