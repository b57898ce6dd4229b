WITH batch AS (SELECT * EXCLUDE (rn) FROM $station_dim_first_load)
SELECT batch.* FROM batch LEFT JOIN stored_stations USING (id)
UNION ALL
SELECT * FROM stored_stations ANTI JOIN batch USING (id)
