-- Title searches without a match, and whether any completion of their last word would give one.
-- include: query_tokens, title_matches
WITH lost AS (
    SELECT t.qt, count(*) AS searches, max(q.issued_at) AS last_issued_at
    FROM query_tokens t JOIN search_queries q USING (request_id)
    WHERE t.qt NOT IN (SELECT qt FROM title_matches)
    GROUP BY t.qt),
titles AS (
    SELECT ' ' || array_to_string(regexp_extract_all(lower(title), '[\p{L}\p{N}]+(?:[''’][\p{L}\p{N}]+)*'), ' ') AS words
    FROM movies)
SELECT array_to_string(qt, ' ') AS query, searches, last_issued_at,
       EXISTS (SELECT 1 FROM titles WHERE contains(words, ' ' || array_to_string(qt, ' '))) AS hidden_by_limit
FROM lost
