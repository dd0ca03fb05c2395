-- Poster link per tmdbId: base URL + path when the path is a non-empty string.
-- include: parse_metadata
SELECT tmdbId,
       CASE WHEN length(poster_path) > 0 THEN 'https://image.tmdb.org/t/p/w500' || poster_path ELSE '' END AS poster
FROM parse_metadata
