-- The ten catalog movies whose factors point in the most similar direction.
WITH usable AS (
    SELECT movieId, CAST(features AS DOUBLE[]) AS f,
           sqrt(list_dot_product(CAST(features AS DOUBLE[]), CAST(features AS DOUBLE[]))) AS length
    FROM movie_factors WHERE movieId IN (SELECT movieId FROM movies)),
scored AS (
    SELECT a.movieId, b.movieId AS similar_movieId, list_dot_product(a.f, b.f) / (a.length * b.length) AS cosine
    FROM usable a JOIN usable b ON a.movieId <> b.movieId
    WHERE a.length > 0 AND b.length > 0)
SELECT movieId, CAST(rk AS INTEGER) AS rank, similar_movieId, cosine
FROM (SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY cosine DESC, similar_movieId) AS rk FROM scored)
WHERE rk <= 10
