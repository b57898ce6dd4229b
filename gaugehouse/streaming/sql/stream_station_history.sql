SELECT * FROM $station_change_history
