-- Matching positions of every distinct query token array in the titles.
-- include: title_postings, title_vocabulary, query_tokens
WITH lasts AS (SELECT DISTINCT qt[len(qt)] AS t FROM query_tokens),
exp AS (
    SELECT t, term FROM (
        SELECT t, term, row_number() OVER (PARTITION BY t ORDER BY term) AS exp_rank
        FROM lasts JOIN title_vocabulary v ON starts_with(v.term, lasts.t))
    WHERE exp_rank <= 10
),
slots AS (
    SELECT qt, unnest(qt) AS t, unnest(range(len(qt))) AS slot, len(qt) AS n
    FROM (SELECT DISTINCT qt FROM query_tokens)
),
slot_terms AS (
    SELECT qt, slot, n, t AS term, false AS is_last FROM slots WHERE slot < n - 1
    UNION ALL
    SELECT s.qt, s.slot, s.n, e.term, true FROM slots s JOIN exp e ON e.t = s.t WHERE s.slot = s.n - 1
)
SELECT s.qt, p.movieId, p.pos - s.slot AS start,
       max(CASE WHEN s.is_last THEN s.term END) AS last_term, any_value(p.dl) AS dl
FROM slot_terms s JOIN title_postings p ON p.term = s.term
GROUP BY s.qt, p.movieId, p.pos - s.slot
HAVING count(*) = any_value(s.n)
