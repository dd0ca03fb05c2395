-- Distinct catalog movies of every final liked list, with titles.
-- include: fold_likes
SELECT DISTINCT f.session_id, f.movieId, m.title
FROM fold_likes f JOIN movies m ON m.movieId = f.movieId
WHERE EXISTS (SELECT 1 FROM links l WHERE l.movieId = f.movieId)
