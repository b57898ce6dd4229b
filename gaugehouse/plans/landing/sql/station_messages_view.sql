SELECT subscription_name, message_id, publish_time, attributes,
       fields['elevation'] AS elevation, fields['latitude'] AS latitude,
       fields['longitude'] AS longitude, fields['name'] AS name, fields['id'] AS id
FROM $judged_deliveries
WHERE kind = 'station'
