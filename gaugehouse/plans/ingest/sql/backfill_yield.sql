WITH answers AS (
    SELECT request_id, run_id, asked.station_id, end_date - start_date + 1 AS days,
           measurement_date,
           coalesce(got.station_id = asked.station_id
               AND measurement_date BETWEEN start_date AND end_date, false) AS wanted
    FROM api_requests AS asked LEFT JOIN $fetched_readings AS got USING (request_id)
    WHERE endpoint = 'data'
)
SELECT request_id, run_id, station_id, CAST(greatest(days, 0) AS INT) AS days_asked,
       CAST(count(DISTINCT measurement_date) FILTER (wanted) AS INT) AS days_answered,
       count(measurement_date) FILTER (NOT wanted) AS stray_records
FROM answers
GROUP BY ALL
