SELECT run_id, CASE WHEN run_id IS NOT NULL THEN finished_at IS NULL END AS died,
       count(*) FILTER (kind = 'datatype') AS datatype_messages,
       count(*) FILTER (kind = 'station') AS station_messages,
       count(*) FILTER (kind = 'measurement') AS measurement_messages,
       count(*) FILTER (reason = 'unknown_kind') AS other_messages,
       max(publish_time) AS last_published
FROM (SELECT DISTINCT message_id, publish_time, kind, reason FROM $judged_deliveries)
FULL JOIN (
    SELECT *, coalesce(
        epoch_us(finished_at),
        (SELECT min(epoch_us(started_at)) - 1 FROM fetch_runs WHERE started_at > run.started_at),
        9223372036854775807) AS ended_at
    FROM fetch_runs AS run
) ON epoch_us(publish_time) BETWEEN epoch_us(started_at) AND ended_at
GROUP BY run_id, finished_at
