-- The ten catalog movies that most sessions liked on each day.
WITH counts AS (
    SELECT CAST(ts AS DATE) AS day, movieId, count(DISTINCT session_id) AS sessions
    FROM like_events
    WHERE lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) = 'like'
    GROUP BY ALL)
SELECT day, CAST(rk AS INTEGER) AS rank, movieId, title, sessions
FROM (
    SELECT c.*, m.title, row_number() OVER (PARTITION BY day ORDER BY sessions DESC, movieId) AS rk
    FROM counts c JOIN movies m USING (movieId))
WHERE rk <= 10
