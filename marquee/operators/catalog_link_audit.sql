-- Catalog defects per movie: no link, several links, no tmdbId, link without movie.
WITH per AS (
    SELECT movieId, count(*) AS link_rows, count(tmdbId) AS with_tmdb FROM links GROUP BY movieId
),
m AS (SELECT m.movieId, coalesce(p.link_rows, 0) AS link_rows, coalesce(p.with_tmdb, 0) AS with_tmdb
      FROM movies m LEFT JOIN per p ON p.movieId = m.movieId)
SELECT movieId, 'no link' AS issue, link_rows FROM m WHERE link_rows = 0
UNION ALL SELECT movieId, 'several links', link_rows FROM m WHERE link_rows >= 2
UNION ALL SELECT movieId, 'no tmdbId', link_rows FROM m WHERE link_rows >= 1 AND with_tmdb = 0
UNION ALL SELECT p.movieId, 'link without movie', p.link_rows FROM per p
          WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movieId = p.movieId)
