SELECT day_, cell.station_id, count(loaded_at) AS facts,
       count(DISTINCT measurement_type_id) AS types,
       CASE WHEN facts = 0 THEN 'missing'
            WHEN bool_or(measurement_type_id IN ('TMIN', 'TMAX')) THEN 'temperature'
            ELSE 'other' END AS state
FROM (SELECT DISTINCT * FROM $station_window_days WHERE station_id IS NOT NULL) AS cell
LEFT JOIN stored_measurements AS fact
    ON fact.station_id = cell.station_id AND measurement_date = day_
GROUP BY day_, cell.station_id
