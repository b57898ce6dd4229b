-- Every delivery of a good measurement message.
SELECT fields['station'] AS station_id, fields['datatype'] AS measurement_type_id,
       day AS measurement_date, numbers['value'] AS measurement, fields['attributes'] AS flags,
       message_id, publish_time, publish_date
FROM $judged_deliveries
WHERE kind = 'measurement' AND reason IS NULL
