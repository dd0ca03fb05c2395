-- First page of ten hits per query by rounded score, then movieId.
-- include: score_hits
SELECT h.request_id, CAST(h.rk AS INTEGER) AS rank, h.movieId, m.title, coalesce(m.genres, 'Unknown') AS genres
FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, movieId) AS rk
    FROM score_hits) h
JOIN movies m ON m.movieId = h.movieId
WHERE h.rk <= 10
