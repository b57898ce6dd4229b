SELECT *, count(*) OVER (PARTITION BY joined_key) AS keys_sharing
FROM (
    SELECT station_id, measurement_type_id, measurement_date,
           station_id || measurement_type_id || measurement_date AS joined_key,
           count(*) AS n_records
    FROM stored_measurements
    GROUP BY ALL
)
WHERE joined_key IS NOT NULL
QUALIFY keys_sharing > 1
