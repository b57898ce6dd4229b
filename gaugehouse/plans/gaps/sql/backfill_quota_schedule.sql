SELECT *, row_number() OVER (ORDER BY start_date, missing_count DESC, station_id) AS priority,
       (priority - 1) // 25 + 1 AS batch_no
FROM (
    SELECT station_id, min(day_) AS start_date, max(day_) AS end_date,
           CAST(count(DISTINCT day_) AS INT) AS missing_count
    FROM $missing_station_days
    WHERE station_id IS NOT NULL
    GROUP BY station_id
)
