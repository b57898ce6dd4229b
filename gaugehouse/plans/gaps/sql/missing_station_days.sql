SELECT *
FROM $station_window_days AS cell
ANTI JOIN stored_measurements AS fact
    ON fact.station_id = cell.station_id AND measurement_date = day_
