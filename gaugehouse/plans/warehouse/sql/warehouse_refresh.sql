WITH facts AS $measurement_fact_merge,
     stations AS $station_dim_merge,
     types AS $measurement_type_dim_rebuild
SELECT *, TIMESTAMP '2024-03-31 07:00:00' AS loaded_at FROM $temperature_rows
