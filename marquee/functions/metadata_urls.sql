-- The two metadata API paths of every links row.
SELECT movieId, tmdbId,
       '/movie/' || CAST(tmdbId AS VARCHAR) AS movie_url,
       '/movie/' || CAST(tmdbId AS VARCHAR) || '/credits' AS credits_url
FROM links
