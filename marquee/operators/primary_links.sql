-- One row per linked movie with its smallest non-null tmdbId.
SELECT movieId, min(tmdbId) AS tmdbId FROM links GROUP BY movieId
