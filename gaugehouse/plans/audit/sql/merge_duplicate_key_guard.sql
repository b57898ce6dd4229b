SELECT publish_date, station_id, measurement_type_id, measurement_date, count(*) AS messages,
       count(DISTINCT [measurement]) AS distinct_values,
       count(DISTINCT [measurement]) FILTER (latest) > 1 AS tied
FROM (
    SELECT *, publish_time = max(publish_time) OVER (
        PARTITION BY publish_date, station_id, measurement_type_id, measurement_date) AS latest
    FROM $keyed_measurements
)
GROUP BY ALL
HAVING count(*) > 1
