WITH readings AS (
    SELECT station_id, measurement_type_id, measurement_date FROM stored_measurements
    UNION
    SELECT station_id, measurement_type_id, measurement_date FROM $keyed_measurements
), unknown AS (
    SELECT station_id, count(*) AS facts
    FROM readings ANTI JOIN stored_stations ON id = station_id
    GROUP BY station_id
)
SELECT station_id, min(id) AS listed_id, count(DISTINCT id) AS candidates, facts
FROM unknown JOIN stored_stations ON upper(trim(id, ' ')) = upper(trim(station_id, ' '))
GROUP BY ALL
