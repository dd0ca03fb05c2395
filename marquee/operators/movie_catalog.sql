-- Movies joined to their links rows.
SELECT m.movieId, m.title, m.genres, l.imdbId, l.tmdbId
FROM movies m JOIN links l ON l.movieId = m.movieId
