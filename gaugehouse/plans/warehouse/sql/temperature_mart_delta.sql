SELECT * EXCLUDE (copies), CAST(sum(copies) AS BIGINT) AS copies_change
FROM (
    SELECT *, 1 AS copies FROM $temperature_after_keyed_merge
    UNION ALL
    SELECT * EXCLUDE (loaded_at), -1 FROM $temperature_mart_rebuild
)
GROUP BY ALL
HAVING sum(copies) <> 0
