-- The catalog row and chosen tmdbId of every resolving details request.
-- include: normalize_movie_id, primary_links
SELECT n.request_id, n.movieId, p.tmdbId, m.title, m.genres
FROM normalize_movie_id n
JOIN movies m ON m.movieId = n.movieId
JOIN primary_links p ON p.movieId = n.movieId
