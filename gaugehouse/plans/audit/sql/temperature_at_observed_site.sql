WITH listings AS (
    SELECT *, CAST(make_timestamp(epoch_us(publish_time)) AS DATE) AS listed_on,
           min(listed_on) OVER (PARTITION BY id) AS first_listed_on
    FROM $good_stations
)
SELECT DISTINCT ON (station_id, measurement_type_id, measurement_date)
       station_id, measurement_type_id, measurement_date, measurement AS celsius, elevation,
       latitude, longitude
FROM $newest_measurements
JOIN listings ON id = station_id AND listed_on <= greatest(measurement_date, first_listed_on)
WHERE keyed AND measurement_type_id IN ('TMIN', 'TMAX')
ORDER BY listings.publish_time DESC, listings.message_id DESC
