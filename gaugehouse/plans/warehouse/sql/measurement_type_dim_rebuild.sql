SELECT *, TIMESTAMP '2024-03-31 07:00:00' AS loaded_at
FROM (
    SELECT fields['id'] AS id, last(fields['name'] ORDER BY publish_time, message_id) AS name
    FROM $judged_deliveries
    WHERE kind = 'datatype' AND reason IS NULL
    GROUP BY id
    UNION VALUES ('TMAX', 'Maximum Temperature'), ('TMIN', 'Minimum Temperature')
)
