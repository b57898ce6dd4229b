-- The newest good measurement message of each key, null keys included.
SELECT *, station_id || measurement_type_id || measurement_date IS NOT NULL AS keyed
FROM $good_measurements
QUALIFY row_number() OVER (
    PARTITION BY station_id, measurement_type_id, measurement_date
    ORDER BY publish_time DESC, message_id DESC) = 1
