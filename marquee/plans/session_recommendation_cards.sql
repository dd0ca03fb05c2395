-- Session recommendations with display text; unlinked movies dropped after the limit.
-- include: recommend_for_sessions, movie_cards
SELECT r.session_id, r.rank, r.movieId, r.title, r.rating, c.genres, c.poster, c.plot, c."cast"
FROM recommend_for_sessions r JOIN movie_cards c ON c.movieId = r.movieId
