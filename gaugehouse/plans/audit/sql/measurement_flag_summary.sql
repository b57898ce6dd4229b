WITH flagged AS (
    SELECT *, nullif(string_split(flags, ',')[2], '') AS quality_flag,
           nullif(string_split(flags, ',')[3], '') AS source_flag,
           count(*) OVER (PARTITION BY measurement_type_id) AS type_readings
    FROM $newest_measurements
    WHERE keyed
)
SELECT measurement_type_id, quality_flag, source_flag, count(*) AS readings,
       count(DISTINCT station_id) AS stations, count(*) / max(type_readings) AS share_of_type
FROM flagged
GROUP BY ALL
