-- Every interactions row of every request's neighbours.
-- include: similar_users
SELECT n.request_id, i.userId, i.movieId, i.rating_im
FROM similar_users n JOIN interactions i ON i.userId = n.userId
