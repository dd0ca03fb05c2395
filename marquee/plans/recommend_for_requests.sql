-- Ten best unseen movies per valid request, from its three most-overlapping users.
-- include: parse_like_requests
WITH likes AS (
    SELECT DISTINCT request_id, unnest(liked_movies) AS movieId
    FROM parse_like_requests WHERE error IS NULL
),
overlap AS (
    SELECT l.request_id, r.userId, count(*) AS common_likes
    FROM likes l JOIN ratings r ON r.movieId = l.movieId
    GROUP BY l.request_id, r.userId
),
neighbors AS (
    SELECT request_id, userId FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY common_likes DESC, userId) AS rn
        FROM overlap) WHERE rn <= 3
),
candidates AS (
    SELECT n.request_id, i.userId, i.movieId, m.title,
           list_dot_product(CAST(uf.features AS DOUBLE[]), CAST(mf.features AS DOUBLE[])) AS score
    FROM neighbors n
    JOIN interactions i ON i.userId = n.userId
    JOIN movies m ON m.movieId = i.movieId
    JOIN user_factors uf ON uf.userId = i.userId
    JOIN movie_factors mf ON mf.movieId = i.movieId
    WHERE NOT EXISTS (SELECT 1 FROM likes l WHERE l.request_id = n.request_id AND l.movieId = i.movieId)
)
SELECT request_id, CAST(rk AS INTEGER) AS rank, movieId, title, score AS rating
FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, movieId, userId) AS rk
    FROM candidates)
WHERE rk <= 10
