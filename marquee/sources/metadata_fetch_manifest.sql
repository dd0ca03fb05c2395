-- Linked ids and endpoints whose latest fetch is missing or not a 200.
-- include: land_metadata_responses
WITH wanted AS (
    SELECT tmdbId, endpoint FROM (SELECT DISTINCT tmdbId FROM links WHERE tmdbId IS NOT NULL)
    CROSS JOIN (VALUES ('movie'), ('credits')) e(endpoint)
)
SELECT w.tmdbId, w.endpoint,
       '/movie/' || CAST(w.tmdbId AS VARCHAR) || CASE WHEN w.endpoint = 'credits' THEN '/credits' ELSE '' END AS url
FROM wanted w
WHERE NOT EXISTS (SELECT 1 FROM land_metadata_responses r
                  WHERE r.tmdbId = w.tmdbId AND r.endpoint = w.endpoint AND r.status = 200)
