SELECT subscription_name, message_id, publish_time, attributes,
       fields['name'] AS name, fields['id'] AS id
FROM $judged_deliveries
WHERE kind = 'datatype'
