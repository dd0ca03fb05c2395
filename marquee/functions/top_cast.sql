-- First five billed cast names per tmdbId.
-- include: parse_metadata
SELECT tmdbId, coalesce(cast_names[1:5], []) AS "cast" FROM parse_metadata
