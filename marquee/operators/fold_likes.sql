-- Final liked list of every session: a movie keeps its latest n likes,
-- n = sum(d) - least(0, min running sum of d), d = +1 like / -1 unlike.
-- include: ingest_like_events
WITH steps AS (
    SELECT session_id, seq, movieId, CASE WHEN action = 'like' THEN 1 ELSE -1 END AS d
    FROM ingest_like_events
),
running AS (
    SELECT *,
           sum(d) OVER (PARTITION BY session_id, movieId ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rs,
           coalesce(sum(CASE WHEN d = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY session_id, movieId ORDER BY seq
                                                                 ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS likes_after
    FROM steps
),
counted AS (
    SELECT *, sum(d) OVER (PARTITION BY session_id, movieId) - least(0, min(rs) OVER (PARTITION BY session_id, movieId)) AS n
    FROM running
)
SELECT session_id, CAST(row_number() OVER (PARTITION BY session_id ORDER BY seq) AS INTEGER) AS pos, movieId
FROM counted
WHERE d = 1 AND likes_after < n
