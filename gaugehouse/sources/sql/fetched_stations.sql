-- The good records of the accepted attempts of requests for the station list.
WITH records AS (
    SELECT received_at, unnest(records) AS record
    FROM $accepted_attempts JOIN $judged_pages USING (request_id, attempt)
    WHERE endpoint = 'stations'
), unpacked AS (
    SELECT received_at, map_from_entries([
        (name, CASE WHEN json_type(record, name) NOT IN ('OBJECT', 'ARRAY')
                    THEN json_extract_string(record, name) END)
        FOR name IN ['id', 'elevation', 'latitude', 'longitude']
    ]) AS fields
    FROM records
)
SELECT fields['id'] AS id, received_at
FROM unpacked
WHERE list_bool_and([
    fields[name] IS NULL OR coalesce(isfinite(try_cast(fields[name] AS DOUBLE)), false)
        AND regexp_full_match(fields[name], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    FOR name IN ['elevation', 'latitude', 'longitude']
])
