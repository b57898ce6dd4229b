SELECT id AS station_id, list(day_ ORDER BY day_) AS missing_days, min(day_) AS start_date,
       max(day_) AS end_date
FROM (
    SELECT id, DATE '2024-03-24' + CAST(unnest(range(8)) AS INT) AS day_
    FROM $stream_station_upsert
)
ANTI JOIN $good_measurements ON station_id = id AND measurement_date = day_
GROUP BY id
