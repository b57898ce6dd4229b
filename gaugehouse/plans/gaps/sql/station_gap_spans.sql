WITH spans AS (
    SELECT station_id, measurement_date + 1 AS gap_start,
           lead(measurement_date) OVER (PARTITION BY station_id ORDER BY measurement_date) - 1
               AS gap_end
    FROM stored_measurements
    WHERE station_id IS NOT NULL AND measurement_date IS NOT NULL
)
SELECT *, CAST(gap_end - gap_start + 1 AS INT) AS gap_days,
       CAST(greatest(least(gap_end, DATE '2024-02-10') - gap_start + 1, 0) AS INT)
           AS days_beyond_lookback
FROM spans
WHERE gap_start <= gap_end
