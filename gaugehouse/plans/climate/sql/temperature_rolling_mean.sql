WITH daily AS $daily_temperatures
SELECT own.*, CAST(count(*) AS INT) AS days_in_window, avg(earlier.celsius) AS window_avg,
       own.celsius - max(earlier.celsius) FILTER (
           earlier.measurement_date = own.measurement_date - 1) AS change_from_yesterday
FROM daily AS own JOIN daily AS earlier USING (station_id, measurement_type_id)
WHERE own.measurement_date - earlier.measurement_date BETWEEN 0 AND 7
GROUP BY own.station_id, own.measurement_type_id, own.measurement_date, own.celsius
