-- Distinct ratings rows whose rating is one of 0.5, 1.0, ..., 5.0.
SELECT DISTINCT userId, movieId, rating, rated_at FROM ratings
WHERE rating BETWEEN 0.5 AND 5.0 AND floor(rating * 2) = rating * 2
