SELECT station_id, measurement_type_id, measurement_date, measurement, request_id
FROM $fetched_readings
QUALIFY row_number() OVER (
    PARTITION BY station_id, measurement_type_id, measurement_date
    ORDER BY received_at DESC, request_id DESC, page_offset DESC, position DESC) = 1
