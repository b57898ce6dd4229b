SELECT floor(elevation / 250) * 250 AS elevation_band, measurement_type_id, count(*) AS readings,
       avg(measurement) AS avg_celsius
FROM $stream_measurement_upsert JOIN $unambiguous_stations USING (station_id)
WHERE measurement_type_id IN ('TMIN', 'TMAX') AND measurement IS NOT NULL AND isfinite(elevation)
GROUP BY ALL
