WITH grouped AS (
    SELECT *, CASE
        WHEN reason IS NOT NULL THEN ['rejected', message_id]
        WHEN kind = 'measurement' THEN [kind, fields['station'], fields['datatype'], day::VARCHAR]
        ELSE [kind, fields['id']] END AS rivals
    FROM $judged_deliveries
)
SELECT subscription_name, message_id, publish_time, data, attributes,
       CASE WHEN reason IS NULL THEN 'newest' ELSE 'rejected' END AS kept_as,
       count(*) OVER (PARTITION BY rivals) AS rows_replaced
FROM grouped
QUALIFY row_number() OVER (PARTITION BY rivals ORDER BY publish_time DESC, message_id DESC) = 1
