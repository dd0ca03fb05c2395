-- Current answers with the body kept only when status is 200 and it is a JSON object.
-- include: land_metadata_responses
WITH valid AS (
    SELECT tmdbId, endpoint, CASE WHEN status = 200 AND json_valid(body) THEN body END AS doc
    FROM land_metadata_responses
)
SELECT tmdbId, endpoint, CASE WHEN json_type(doc) = 'OBJECT' THEN doc END AS doc FROM valid
