SELECT message_id, publish_time, kind AS record_type, reason, bad_field, count(*) AS deliveries,
       data
FROM $judged_deliveries
WHERE reason IS NOT NULL
GROUP BY ALL
