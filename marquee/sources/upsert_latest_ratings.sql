-- Current valid rating per (user, movie): latest rated_at, then the higher rating.
SELECT userId, movieId, rating, rated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY userId, movieId ORDER BY rated_at DESC, rating DESC) AS rn
    FROM ratings
    WHERE rating BETWEEN 0.5 AND 5.0 AND floor(rating * 2) = rating * 2)
WHERE rn = 1
