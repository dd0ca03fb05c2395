-- Factor dot product of every distinct interactions pair with both factors.
SELECT p.userId, p.movieId,
       list_dot_product(CAST(uf.features AS DOUBLE[]), CAST(mf.features AS DOUBLE[])) AS score
FROM (SELECT DISTINCT userId, movieId FROM interactions) p
JOIN user_factors uf ON uf.userId = p.userId
JOIN movie_factors mf ON mf.movieId = p.movieId
