-- Details answer of every resolving details request.
-- include: movie_lookup, parse_metadata
SELECT l.request_id, l.movieId, l.title, string_split(l.genres, '|') AS genres,
       CASE WHEN length(d.poster_path) > 0 THEN 'https://image.tmdb.org/t/p/w500' || d.poster_path ELSE '' END AS poster,
       CASE WHEN coalesce(d.has_overview, false) THEN d.overview ELSE 'Plot details not available.' END AS plot,
       coalesce(d.cast_names[1:5], []) AS "cast"
FROM movie_lookup l LEFT JOIN parse_metadata d ON d.tmdbId = l.tmdbId
