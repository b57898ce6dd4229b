WITH marked AS (
    SELECT *, epoch_us(publish_time) - lag(epoch_us(publish_time)) OVER (
        PARTITION BY station_id ORDER BY publish_time) > 30 * 60 * 1000000 AS opens
    FROM $keyed_measurements
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY station_id ORDER BY publish_time) AS burst
    FROM marked
)
SELECT station_id, min(publish_time) AS burst_start, max(publish_time) AS burst_end,
       count(*) AS messages, count(DISTINCT (measurement_type_id, measurement_date)) AS readings
FROM numbered
GROUP BY station_id, burst
