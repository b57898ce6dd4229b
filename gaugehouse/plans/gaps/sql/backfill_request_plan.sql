SELECT station_id, list(DISTINCT day_ ORDER BY day_) AS missing_days,
       CAST(min(day_) AS VARCHAR) AS startdate, CAST(max(day_) AS VARCHAR) AS enddate,
       CAST(max(day_) - min(day_) + 1 - count(DISTINCT day_) AS INT) AS refetched_days,
       'metric' AS units
FROM $missing_station_days
WHERE station_id IS NOT NULL
GROUP BY station_id
