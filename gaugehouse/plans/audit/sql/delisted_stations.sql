WITH listings AS (
    SELECT fields['id'] AS id, publish_time, publish_date
    FROM $judged_deliveries
    WHERE kind = 'station' AND id IS NOT NULL
    UNION
    SELECT id, NULL, NULL FROM stored_stations WHERE id IS NOT NULL
), latest_list AS (
    SELECT max(started_at) AS started_at
    FROM fetch_runs JOIN listings ON publish_time BETWEEN started_at AND finished_at
)
SELECT id, max(publish_date) AS last_listed,
       CAST(CAST(make_timestamp(epoch_us(started_at)) AS DATE) - last_listed AS INT) AS days_absent
FROM listings JOIN latest_list ON started_at IS NOT NULL
GROUP BY id, started_at
HAVING coalesce(max(publish_time) < started_at, true)
