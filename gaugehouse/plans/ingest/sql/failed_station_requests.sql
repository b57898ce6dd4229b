WITH last_pages AS (
    SELECT *, count(DISTINCT attempt) OVER (PARTITION BY request_id) AS tries
    FROM $judged_pages
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC, page_offset DESC) = 1
)
SELECT request_id, run_id, station_id, start_date, end_date,
       CAST(coalesce(tries, 0) AS INT) AS attempts,
       greatest(3 - attempts, 0) AS tries_left,
       status AS last_status,
       CASE WHEN tries IS NULL THEN 'no_response'
            WHEN status IS NULL THEN 'timeout'
            WHEN status <> 200 THEN 'http_error'
            WHEN empty THEN 'no_data'
            WHEN NOT sound THEN 'bad_body'
            ELSE 'incomplete' END AS reason
FROM api_requests LEFT JOIN last_pages USING (request_id)
WHERE endpoint = 'data' AND request_id NOT IN (SELECT request_id FROM $accepted_attempts)
