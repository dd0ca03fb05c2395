-- Token arrays of the search queries that have at least one token.
SELECT request_id, qt FROM (
    SELECT request_id, regexp_extract_all(lower(q), '[\p{L}\p{N}]+(?:[''’][\p{L}\p{N}]+)*') AS qt
    FROM search_queries)
WHERE len(qt) > 0
