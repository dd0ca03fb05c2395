-- Recommendations with display text; rows of unlinked movies dropped after the limit.
-- include: recommend_for_requests, movie_cards
SELECT r.request_id, r.rank, r.movieId, r.title, r.rating, c.genres, c.poster, c.plot, c."cast"
FROM recommend_for_requests r JOIN movie_cards c ON c.movieId = r.movieId
