-- Ten best unseen movies per valid request, each movie once by its best candidate row.
-- include: exclude_liked
WITH best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id, movieId ORDER BY score DESC, userId) AS b
        FROM exclude_liked)
    WHERE b = 1
)
SELECT request_id, CAST(rk AS INTEGER) AS rank, movieId, title, score AS rating
FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, movieId) AS rk
    FROM best)
WHERE rk <= 10
