-- Neighbour candidates not liked, in the catalog and with both factors, with scores.
-- include: parse_like_requests, neighbor_candidates
WITH likes AS (
    SELECT DISTINCT request_id, unnest(liked_movies) AS movieId
    FROM parse_like_requests WHERE error IS NULL
)
SELECT c.request_id, c.userId, c.movieId, m.title,
       list_dot_product(CAST(uf.features AS DOUBLE[]), CAST(mf.features AS DOUBLE[])) AS score
FROM neighbor_candidates c
JOIN movies m ON m.movieId = c.movieId
JOIN user_factors uf ON uf.userId = c.userId
JOIN movie_factors mf ON mf.movieId = c.movieId
WHERE NOT EXISTS (SELECT 1 FROM likes l WHERE l.request_id = c.request_id AND l.movieId = c.movieId)
