-- Each recommendation with the neighbour behind it and the liked movies that neighbour rated.
-- include: parse_like_requests, exclude_liked, similar_users
WITH best AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, movieId, userId) AS rk
    FROM exclude_liked
),
likes AS (
    SELECT request_id, movieId, min(place) AS place
    FROM (SELECT request_id, unnest(liked_movies) AS movieId, generate_subscripts(liked_movies, 1) AS place
          FROM parse_like_requests WHERE error IS NULL)
    GROUP BY request_id, movieId
),
shared AS (
    SELECT n.request_id, n.userId, n.common_likes,
           list(l.movieId ORDER BY l.place) AS shared_movies,
           coalesce(list(m.title ORDER BY l.place) FILTER (WHERE m.title IS NOT NULL), []) AS shared_titles
    FROM similar_users n
    JOIN likes l ON l.request_id = n.request_id
    LEFT JOIN movies m ON m.movieId = l.movieId
    WHERE (n.userId, l.movieId) IN (SELECT (userId, movieId) FROM ratings)
    GROUP BY n.request_id, n.userId, n.common_likes
)
SELECT b.request_id, CAST(b.rk AS INTEGER) AS rank, b.movieId, b.userId AS neighbor_id,
       s.common_likes, s.shared_movies, s.shared_titles
FROM best b
JOIN shared s ON s.request_id = b.request_id AND s.userId = b.userId
WHERE b.rk <= 10
