-- Clicks: one row per (session_id, seq), action trimmed and lower-cased, like/unlike with a movie.
WITH once AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY session_id, seq) AS rn FROM like_events)
    WHERE rn = 1
)
SELECT session_id, seq, ts, received_at,
       lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS action, movieId
FROM once
WHERE lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) IN ('like', 'unlike') AND movieId IS NOT NULL
