-- Every landing row with its kind, its fields as text, their typed values, and what is wrong.
WITH readable AS MATERIALIZED (
    SELECT text, map_from_entries([
        (name, CASE json_type(json_extract(text, '$.*')[position])
            WHEN 'OBJECT' THEN NULL
            WHEN 'ARRAY' THEN NULL
            ELSE json_extract_string(numbers_quoted, '$.*')[position] END)
        FOR name, position IN json_keys(text)
    ]) AS fields
    FROM (
        SELECT text, regexp_replace(text, '"((?:[^"\\]|\\.)*)"|(-?\d[-+.\deE]*)', '"\1\2"', 'g')
            AS numbers_quoted
        FROM $readable_texts
    )
), typed AS (
    SELECT landing.*,
           CAST(make_timestamp(epoch_us(publish_time)) AS DATE) AS publish_date,
           sent.fields['record_type'] AS kind,
           payload.text AS payload,
           payload.fields,
           map_from_entries([
               (name, CASE WHEN isfinite(try_cast(payload.fields[name] AS DOUBLE))
                            AND regexp_full_match(
                                payload.fields[name], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                           THEN try_cast(payload.fields[name] AS DOUBLE) END)
               FOR name IN ['elevation', 'latitude', 'longitude', 'value']
           ]) AS numbers,
           CASE WHEN regexp_matches(payload.fields['date'], '^\d{4}-\d\d-\d\d')
                 AND payload.fields['date'] NOT LIKE '0000%'
                THEN try_cast(left(payload.fields['date'], 10) AS DATE) END AS day
    FROM landing
    LEFT JOIN readable AS sent ON sent.text = landing.attributes
    LEFT JOIN readable AS payload ON payload.text = try(decode(landing.data))
), checked AS (
    SELECT *, CASE
        WHEN kind = 'measurement' AND fields['date'] IS NOT NULL AND day IS NULL THEN 'date'
        ELSE [
            name FOR name IN CASE kind
                WHEN 'measurement' THEN ['value']
                WHEN 'station' THEN ['elevation', 'latitude', 'longitude'] END
            IF fields[name] IS NOT NULL AND numbers[name] IS NULL
        ][1] END AS bad_field
    FROM typed
)
SELECT *, CASE
    WHEN kind IS NULL OR kind NOT IN ('datatype', 'station', 'measurement') THEN 'unknown_kind'
    WHEN payload IS NULL THEN 'unreadable_payload'
    WHEN bad_field = 'date' THEN 'bad_date'
    WHEN bad_field IS NOT NULL THEN 'bad_number' END AS reason
FROM checked
