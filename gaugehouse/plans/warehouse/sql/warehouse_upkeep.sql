SELECT 'landing' AS table_name, CAST(make_timestamp(epoch_us(publish_time)) AS DATE) AS day_,
       count(*) FILTER (NOT kept) AS rows_before, count(*) FILTER (kept) AS rows_after,
       CAST(NULL AS DOUBLE) AS value_sum
FROM (
    SELECT publish_time, false AS kept FROM landing
    UNION ALL SELECT publish_time, true FROM $landing_compaction
)
GROUP BY day_
UNION ALL
SELECT 'measurement', measurement_date, count(*), count(*),
       sum(measurement) FILTER (isfinite(measurement))
FROM $measurement_fact_merge
GROUP BY measurement_date
