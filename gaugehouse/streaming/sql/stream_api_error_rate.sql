WITH calls AS (
    SELECT status, (epoch_us(received_at) // 300000000 - unnest([0, 1])) * 300 AS first_second
    FROM (SELECT DISTINCT * FROM api_responses)
)
SELECT to_timestamp(first_second) AS window_start, to_timestamp(first_second + 600) AS window_end,
       count(*) AS calls, count(*) FILTER (status IS DISTINCT FROM 200) AS errors,
       count(*) FILTER (status = 429) AS throttled, errors / count(*) AS error_rate
FROM calls
GROUP BY first_second
