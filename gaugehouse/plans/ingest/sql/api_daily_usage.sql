SELECT *, CAST(sum(calls) OVER (PARTITION BY call_date) AS BIGINT) AS day_calls
FROM (
    SELECT CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS call_date, endpoint,
           count(*) AS calls,
           count(*) FILTER (attempt > 1) AS retries,
           count(*) FILTER (status IS NULL) AS timeouts,
           count(*) FILTER (status <> 200) AS http_errors,
           count(*) FILTER (status = 200 AND empty) AS empty_answers,
           CAST(coalesce(sum(strlen(body)), 0) AS BIGINT) AS body_bytes
    FROM $judged_pages LEFT JOIN api_requests USING (request_id)
    GROUP BY ALL
)
