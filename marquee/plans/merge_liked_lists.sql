-- Final liked list (in list order, [] when empty) and largest seq of every session.
-- include: fold_likes
WITH sessions AS (SELECT session_id, max(seq) AS last_seq FROM like_events GROUP BY session_id),
lists AS (SELECT session_id, list(movieId ORDER BY pos) AS liked_movies FROM fold_likes GROUP BY session_id)
SELECT s.session_id, coalesce(l.liked_movies, CAST([] AS BIGINT[])) AS liked_movies, s.last_seq
FROM sessions s LEFT JOIN lists l ON l.session_id = s.session_id
