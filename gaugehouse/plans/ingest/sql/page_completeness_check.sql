SELECT request_id, attempt,
       count(*) AS pages,
       count(*) FILTER (NOT sound) AS unsound_pages,
       CAST(coalesce(sum(len(records)), 0) AS BIGINT) AS received,
       arg_max(page.declared, page_offset) FILTER (sound) AS declared,
       unsound_pages = 0 AND received >= arg_max(page.declared, page_offset) AS complete
FROM $judged_pages AS page
GROUP BY request_id, attempt
