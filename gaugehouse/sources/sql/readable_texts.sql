-- Every payload, attribute text and response body that is exactly one object in strict JSON,
-- with no name twice. DuckDB itself also takes trailing commas, NaN and Infinity.
WITH texts AS (
    SELECT try(decode(data)) AS text FROM landing
    UNION SELECT attributes FROM landing
    UNION SELECT body FROM api_responses
), objects AS MATERIALIZED (
    SELECT text, row_number() OVER () AS text_no
    FROM texts
    WHERE try(json_type(text)) = 'OBJECT'
      AND NOT regexp_matches(
          regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
), names AS (
    SELECT text_no, unnest(json_keys(text, '$..*') || [json_keys(text)]) AS names FROM objects
)
SELECT text
FROM objects
WHERE text_no NOT IN (SELECT text_no FROM names WHERE len(names) > list_unique(names))
