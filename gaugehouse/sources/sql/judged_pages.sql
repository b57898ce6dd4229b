-- Each page once, with its records and declared total if it is sound.
WITH pages AS (
    SELECT DISTINCT api_responses.*, text
    FROM api_responses LEFT JOIN $readable_texts ON text = body
), judged AS (
    SELECT *, coalesce(
        status = 200
        AND json_type(text, '$.results') = 'ARRAY'
        AND list_has_all(['OBJECT'], json_type(text, '$.results[*]'))
        AND json_type(text, '$.metadata.resultset.count') IN ('BIGINT', 'UBIGINT'), false) AS sound
    FROM pages
)
SELECT request_id, attempt, page_offset, received_at, status, body, sound,
       coalesce(len(json_keys(text)) = 0, false) AS empty,
       CASE WHEN sound THEN json_extract(text, '$.results[*]') END AS records,
       CASE WHEN sound THEN CAST(text ->> '$.metadata.resultset.count' AS BIGINT) END AS declared
FROM judged
