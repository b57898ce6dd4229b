WITH calls AS (
    SELECT request_id, count(DISTINCT attempt) AS tries,
           count(DISTINCT (attempt, page_offset)) AS pages
    FROM api_responses
    GROUP BY request_id
)
SELECT request.run_id,
       CAST(coalesce(sum(tries), 0) AS BIGINT) AS api_call_count,
       CAST(coalesce(sum(pages), 0) AS BIGINT) AS http_call_count,
       count(*) FILTER (attempt IS NULL AND request.endpoint = 'data') AS error_count,
       bool_or(attempt IS NULL AND request.endpoint IN ('datatypes', 'stations')) AS aborted,
       CAST(coalesce(sum(received), 0) AS BIGINT) AS record_count,
       any_value((epoch_us(finished_at) - epoch_us(started_at)) // 1000000) AS duration_in_seconds
FROM api_requests AS request
LEFT JOIN calls USING (request_id)
LEFT JOIN $accepted_attempts AS accepted USING (request_id)
LEFT JOIN fetch_runs ON fetch_runs.run_id = request.run_id
GROUP BY request.run_id
