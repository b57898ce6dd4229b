-- Classes and links of all documents, from the exact similarity of every two that share an n-gram.
WITH RECURSIVE ngrams AS (
    SELECT DISTINCT doc_id, unnest([
        coalesce(array_to_string(words[first:first + 4], ' '), '')
        FOR first IN generate_series(1, greatest(len(words) - 4, 1))
    ]) AS ngram
    FROM (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    )
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM ngrams
), links AS (
    SELECT one.doc_id, other.doc_id AS other_id, 2 * count(*) = one.size + other.size AS is_copy
    FROM sized AS one
    JOIN sized AS other USING (ngram)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
), reachable AS (
    SELECT doc_id, other_id FROM links
    UNION
    SELECT reachable.doc_id, links.other_id
    FROM reachable
    JOIN links ON links.doc_id = reachable.other_id
)
SELECT doc_id, class_id, count(*) - 1 AS n_links, count(*) FILTER (is_copy) - 1 AS n_copies
FROM links
JOIN (SELECT doc_id, min(other_id) AS class_id FROM reachable GROUP BY doc_id) USING (doc_id)
GROUP BY doc_id, class_id
