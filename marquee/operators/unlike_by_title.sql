-- Liked lists when an unlike removes the first catalog movie bearing the same title.
-- include: ingest_like_events, resolve_titles
WITH targets AS (
    SELECT m.movieId, r.movieId AS target
    FROM movies m JOIN resolve_titles r ON r.title = m.title
    WHERE EXISTS (SELECT 1 FROM links l WHERE l.movieId = m.movieId)
),
steps AS (
    SELECT c.session_id, c.seq,
           CASE WHEN c.action = 'unlike' AND t.target IS NOT NULL THEN t.target ELSE c.movieId END AS movieId,
           CASE WHEN c.action = 'like' THEN 1 ELSE -1 END AS d
    FROM ingest_like_events c LEFT JOIN targets t ON t.movieId = c.movieId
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
