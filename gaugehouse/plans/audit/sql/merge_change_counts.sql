WITH keys AS (
    SELECT measurement_type_id,
           CASE WHEN count(loaded_at) = 0 THEN 'inserted'
                WHEN count(message_id) = 0 THEN 'untouched'
                WHEN bool_and(batch.measurement IS NOT DISTINCT FROM target.measurement)
                    THEN 'unchanged'
                ELSE 'changed' END AS outcome
    FROM $newest_measurements AS batch
    FULL JOIN stored_measurements AS target
        USING (station_id, measurement_type_id, measurement_date)
    WHERE station_id || measurement_type_id || measurement_date IS NOT NULL
    GROUP BY station_id, measurement_type_id, measurement_date
)
SELECT measurement_type_id,
       count(*) FILTER (outcome = 'inserted') AS inserted,
       count(*) FILTER (outcome = 'changed') AS changed,
       count(*) FILTER (outcome = 'unchanged') AS unchanged,
       count(*) FILTER (outcome = 'untouched') AS untouched
FROM keys
GROUP BY measurement_type_id
