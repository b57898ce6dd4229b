WITH ids AS (
    SELECT id, bool_and(landed) AS is_new
    FROM (SELECT id, false AS landed FROM stored_stations UNION SELECT id, true FROM $good_stations)
    WHERE id IS NOT NULL
    GROUP BY id
)
SELECT id AS station_id, row_number() OVER (ORDER BY is_new, id) AS station_key,
       CASE WHEN NOT is_new THEN station_key END AS first_load_key, is_new
FROM ids
