-- The keyed records of the accepted attempts of station requests.
WITH records AS (
    SELECT request_id, requested_at, received_at, page_offset,
           unnest(records) AS record, generate_subscripts(records, 1) AS position
    FROM $accepted_attempts JOIN $judged_pages USING (request_id, attempt)
    WHERE endpoint = 'data'
), unpacked AS (
    SELECT *, map_from_entries([
        (name, CASE WHEN json_type(record, name) NOT IN ('OBJECT', 'ARRAY')
                    THEN json_extract_string(record, name) END)
        FOR name IN ['station', 'datatype', 'date', 'value']
    ]) AS fields
    FROM records
)
SELECT request_id, requested_at, received_at, page_offset, position,
       fields['station'] AS station_id, fields['datatype'] AS measurement_type_id,
       try_cast(left(fields['date'], 10) AS DATE) AS measurement_date,
       try_cast(fields['value'] AS DOUBLE) AS measurement
FROM unpacked
WHERE station_id IS NOT NULL AND measurement_type_id IS NOT NULL AND measurement_date IS NOT NULL
  AND regexp_matches(fields['date'], '^\d{4}-\d\d-\d\d') AND fields['date'] NOT LIKE '0000%'
  AND (fields['value'] IS NULL OR isfinite(measurement)
       AND regexp_full_match(fields['value'], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'))
