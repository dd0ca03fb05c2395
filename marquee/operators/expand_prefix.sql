-- First ten vocabulary terms (code point order) starting with each query's last token.
-- include: title_vocabulary, query_tokens
WITH lasts AS (SELECT DISTINCT qt[len(qt)] AS t FROM query_tokens),
exp AS (
    SELECT t, term, row_number() OVER (PARTITION BY t ORDER BY term) AS exp_rank
    FROM lasts JOIN title_vocabulary v ON starts_with(v.term, lasts.t)
)
SELECT q.request_id, CAST(e.exp_rank AS INTEGER) AS exp_rank, e.term
FROM query_tokens q JOIN exp e ON e.t = q.qt[len(q.qt)]
WHERE e.exp_rank <= 10
