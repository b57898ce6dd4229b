SELECT CASE WHEN reason IS NULL THEN kind ELSE 'quarantine' END AS destination, publish_date,
       count(*) AS deliveries, count(DISTINCT message_id) AS messages,
       count(*) FILTER (reason IS NULL AND CASE kind
           WHEN 'measurement' THEN fields['station'] || fields['datatype'] || fields['date']
           ELSE fields['id'] END IS NULL) AS keyless
FROM $judged_deliveries
GROUP BY ALL
