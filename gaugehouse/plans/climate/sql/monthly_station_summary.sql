WITH daily AS (
    SELECT station_id, measurement_type_id, measurement_date, avg(measurement) AS value,
           CAST(date_trunc('month', measurement_date) AS DATE) AS month_start
    FROM stored_measurements
    WHERE station_id || measurement_type_id || measurement_date IS NOT NULL
      AND isfinite(measurement)
    GROUP BY ALL
)
SELECT station_id, measurement_type_id, month_start, CAST(count(*) AS INT) AS days_reported,
       CAST(day(last_day(month_start)) - count(*) AS INT) AS days_missing,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value,
       sum(value) AS total_value
FROM daily
GROUP BY station_id, measurement_type_id, month_start
