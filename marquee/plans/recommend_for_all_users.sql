-- The ten best catalog movies of every user with factors, among those without an interaction.
WITH scored AS (
    SELECT u.userId, m.movieId,
           list_dot_product(CAST(u.features AS DOUBLE[]), CAST(m.features AS DOUBLE[])) AS score
    FROM user_factors u CROSS JOIN (SELECT * FROM movie_factors WHERE movieId IN (SELECT movieId FROM movies)) m
    WHERE NOT EXISTS (SELECT 1 FROM interactions i WHERE i.userId = u.userId AND i.movieId = m.movieId))
SELECT userId, CAST(rk AS INTEGER) AS rank, movieId, score
FROM (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY score DESC, movieId) AS rk FROM scored)
WHERE rk <= 10
