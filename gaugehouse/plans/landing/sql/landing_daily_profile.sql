SELECT publish_date,
       CASE WHEN reason = 'unknown_kind' THEN 'other' ELSE kind END AS record_type,
       count(*) AS deliveries,
       count(DISTINCT message_id) AS messages,
       deliveries - messages AS redeliveries,
       count(DISTINCT message_id) FILTER (reason <> 'unknown_kind') AS bad_messages,
       CAST(coalesce(sum(octet_length(data)), 0) AS BIGINT) AS payload_bytes,
       coalesce(max(octet_length(data)), 0) AS max_payload_bytes,
       min(publish_time) AS first_published,
       max(publish_time) AS last_published
FROM $judged_deliveries
GROUP BY publish_date, record_type
