-- Each request that has a complete attempt, with the first of them.
SELECT api_requests.*, attempt, received
FROM api_requests JOIN $page_completeness_check USING (request_id)
WHERE complete
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt) = 1
