-- The smallest catalog movie id bearing each exact title.
SELECT title, min(movieId) AS movieId
FROM movies m
WHERE title IS NOT NULL AND EXISTS (SELECT 1 FROM links l WHERE l.movieId = m.movieId)
GROUP BY title
