-- The newest good station message of each id, the null id included.
SELECT *
FROM $good_stations
QUALIFY row_number() OVER (PARTITION BY id ORDER BY publish_time DESC, message_id DESC) = 1
