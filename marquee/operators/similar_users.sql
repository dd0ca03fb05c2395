-- The three most-overlapping users per valid request.
-- include: user_overlap
SELECT request_id, CAST(rk AS INTEGER) AS rank, userId, common_likes
FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY common_likes DESC, userId) AS rk
    FROM user_overlap)
WHERE rk <= 3
