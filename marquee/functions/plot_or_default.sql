-- Plot per tmdbId; the default text only when the overview key is absent.
-- include: parse_metadata
SELECT tmdbId, CASE WHEN has_overview THEN overview ELSE 'Plot details not available.' END AS plot
FROM parse_metadata
