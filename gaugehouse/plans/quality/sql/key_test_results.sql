-- The key tests of the relations `types`, `stations`, `facts` and `temperature` of the outer query.
WITH keys AS (
    SELECT 'measurement_type_dim' AS model, id AS key FROM types
    UNION ALL SELECT 'station_dim', id FROM stations
    UNION ALL SELECT 'measurement', station_id || measurement_type_id || measurement_date
              FROM facts
    UNION ALL SELECT 'temperature', station_id || measurement_type_id || measurement_date
              FROM temperature
), counted AS (
    SELECT model, key, count(*) AS n FROM keys GROUP BY ALL
), tests AS (
    SELECT model, unnest(['unique', 'not_null']) AS test
    FROM unnest(['measurement_type_dim', 'station_dim', 'measurement', 'temperature']) AS t (model)
)
SELECT model, test, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
       CASE test WHEN 'unique' THEN count(key) FILTER (n > 1)
                 ELSE CAST(coalesce(sum(n) FILTER (key IS NULL), 0) AS BIGINT) END AS failures,
       failures = 0 AS passed
FROM tests LEFT JOIN counted USING (model)
GROUP BY model, test
