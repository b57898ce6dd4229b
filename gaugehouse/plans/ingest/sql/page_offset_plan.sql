WITH held AS (
    SELECT * FROM $judged_pages WHERE sound
), totals AS (
    SELECT request_id, declared AS total
    FROM held
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC, page_offset DESC) = 1
), needed AS (
    SELECT request_id, unnest(generate_series(1, greatest(total, 1), 1000)) AS page_offset, total
    FROM totals
), sized AS (
    SELECT *, CAST(least(greatest(total - page_offset + 1, 0), 1000) AS INT) AS expected_records
    FROM needed
)
SELECT *, EXISTS (
    FROM held
    WHERE held.request_id = sized.request_id AND held.page_offset = sized.page_offset
      AND len(records) >= expected_records
) AS in_hand
FROM sized
