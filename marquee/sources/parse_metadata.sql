-- One decoded metadata row per tmdbId of the landed answers.
-- include: response_docs
WITH movie AS (
    SELECT tmdbId,
           CASE WHEN json_type(doc, '$.poster_path') = 'VARCHAR' THEN json_extract_string(doc, '$.poster_path') END AS poster_path,
           coalesce(json_type(doc, '$.overview') IS NOT NULL, false) AS has_overview,
           CASE WHEN json_type(doc, '$.overview') = 'VARCHAR' THEN json_extract_string(doc, '$.overview') END AS overview
    FROM response_docs WHERE endpoint = 'movie'
),
credits AS (
    SELECT tmdbId,
           CASE WHEN json_type(doc, '$.cast') = 'ARRAY' THEN
               list_transform(
                   list_filter(json_extract(doc, '$.cast[*]'), lambda e: json_type(e, '$.name') = 'VARCHAR'),
                   lambda e: json_extract_string(e, '$.name'))
           END AS cast_names
    FROM response_docs WHERE endpoint = 'credits'
)
SELECT i.tmdbId, m.poster_path, coalesce(m.has_overview, false) AS has_overview, m.overview, c.cast_names
FROM (SELECT DISTINCT tmdbId FROM response_docs) i
LEFT JOIN movie m ON m.tmdbId = i.tmdbId
LEFT JOIN credits c ON c.tmdbId = i.tmdbId
