SELECT subscription_name, message_id, publish_time, attributes,
       fields['attributes'] AS measurement_attributes, fields['datatype'] AS datatype,
       fields['date'] AS date, fields['station'] AS station, fields['value'] AS value
FROM $judged_deliveries
WHERE kind = 'measurement'
