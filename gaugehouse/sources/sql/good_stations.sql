-- Each good station message, once.
SELECT DISTINCT fields['id'] AS id, fields['name'] AS name, numbers['elevation'] AS elevation,
       numbers['latitude'] AS latitude, numbers['longitude'] AS longitude, message_id, publish_time
FROM $judged_deliveries
WHERE kind = 'station' AND reason IS NULL
