WITH entries AS (
    SELECT measurement_date, 'warmest' AS ranking, station_id, tmax AS celsius, -tmax AS position
    FROM $daily_temperature_range
    UNION ALL
    SELECT measurement_date, 'coldest', station_id, tmin, tmin FROM $daily_temperature_range
)
SELECT measurement_date, ranking,
       CAST(row_number() OVER (PARTITION BY measurement_date, ranking ORDER BY position, station_id)
           AS INT) AS place,
       station_id, celsius
FROM entries
WHERE celsius IS NOT NULL
QUALIFY place <= 3
