WITH daily AS $daily_temperatures
SELECT own.*, CAST(count(*) AS INT) AS neighbours, median(near.celsius) AS local_median,
       own.celsius - local_median AS deviation
FROM daily AS own JOIN daily AS near USING (station_id, measurement_type_id)
WHERE abs(own.measurement_date - near.measurement_date) BETWEEN 1 AND 3
GROUP BY own.station_id, own.measurement_type_id, own.measurement_date, own.celsius
HAVING neighbours >= 3 AND abs(round(deviation, 6)) > 12
