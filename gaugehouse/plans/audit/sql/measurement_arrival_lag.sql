WITH readings AS (
    SELECT measurement_type_id, CAST(min(publish_date) - measurement_date AS INT) AS lag_days
    FROM $keyed_measurements
    GROUP BY station_id, measurement_type_id, measurement_date
)
SELECT DISTINCT *, count(*) OVER (PARTITION BY measurement_type_id, lag_days) AS readings,
       cume_dist() OVER (PARTITION BY measurement_type_id ORDER BY lag_days) AS cumulative_share,
       lag_days BETWEEN 0 AND 7 AS within_lookback
FROM readings
