WITH facts AS $stream_measurement_upsert,
     stations AS $stream_station_upsert,
     types AS $measurement_type_dim_rebuild
SELECT * FROM $temperature_rows
