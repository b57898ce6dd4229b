WITH members AS (
    SELECT kind, message_id, publish_time,
           unnest(json_keys(payload)) AS member, unnest(json_type(payload, '$.*')) AS type
    FROM $judged_deliveries
    WHERE kind IN ('datatype', 'station', 'measurement')
)
SELECT kind AS record_type, member,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(DISTINCT message_id) AS messages,
       min(publish_time) AS first_seen,
       max(publish_time) AS last_seen,
       CASE kind WHEN 'datatype' THEN member IN ('id', 'name')
                 WHEN 'station' THEN member IN ('id', 'name', 'elevation', 'latitude', 'longitude')
                 ELSE member IN ('attributes', 'datatype', 'date', 'station', 'value') END AS used
FROM members
GROUP BY ALL
