WITH records AS (
    SELECT endpoint, unnest(records) AS record
    FROM $accepted_attempts JOIN $judged_pages USING (request_id, attempt)
), fetched AS (
    SELECT endpoint, map_from_entries([
        (name, CASE WHEN json_type(record, name) NOT IN ('OBJECT', 'ARRAY')
                    THEN json_extract_string(record, name) END)
        FOR name IN ['id', 'elevation', 'latitude', 'longitude', 'station', 'date', 'value']
    ]) AS fields
    FROM records
), convertible AS (
    SELECT *
    FROM fetched
    WHERE list_bool_and([
        fields[name] IS NULL OR coalesce(isfinite(try_cast(fields[name] AS DOUBLE)), false)
            AND regexp_full_match(fields[name], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        FOR name IN CASE endpoint
            WHEN 'data' THEN ['value'] ELSE ['elevation', 'latitude', 'longitude'] END
    ])
), known AS (
    SELECT id FROM stored_stations
    UNION SELECT id FROM $good_stations
    UNION SELECT fields['id'] FROM convertible WHERE endpoint = 'stations'
), present AS (
    SELECT station_id, CAST(measurement_date AS VARCHAR) AS day FROM stored_measurements
    UNION SELECT station_id, CAST(measurement_date AS VARCHAR) FROM $good_measurements
    UNION SELECT fields['station'], left(fields['date'], 10)
          FROM convertible WHERE endpoint = 'data'
), wanted AS (
    SELECT id, DATE '2024-04-04' + CAST(unnest(range(8)) AS INT) AS day_
    FROM known
    WHERE id IS NOT NULL
)
SELECT id AS station_id, min(day_) AS start_date, max(day_) AS end_date,
       CAST(count(*) AS INT) AS missing_count
FROM wanted ANTI JOIN present ON station_id = id AND day = CAST(day_ AS VARCHAR)
GROUP BY id
