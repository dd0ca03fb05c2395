-- Every linked catalog movie with its decoded metadata, kept when it has none.
-- include: primary_links, parse_metadata
SELECT m.movieId, p.tmdbId, m.title, m.genres, d.poster_path,
       coalesce(d.has_overview, false) AS has_overview, d.overview, d.cast_names
FROM movies m
JOIN primary_links p ON p.movieId = m.movieId
LEFT JOIN parse_metadata d ON d.tmdbId = p.tmdbId
