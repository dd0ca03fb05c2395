-- Latest fetch per (tmdbId, endpoint).
SELECT tmdbId, endpoint, status, body, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY tmdbId, endpoint ORDER BY fetched_at DESC) AS rn
    FROM metadata_responses)
WHERE rn = 1
