-- Decoded recommendation request bodies: liked_movies keeps only JSON integers.
WITH valid AS (
    SELECT request_id, CASE WHEN json_valid(body) THEN body END AS doc
    FROM rec_requests
),
decoded AS (
    SELECT request_id,
           coalesce(json_type(doc) = 'OBJECT', false) AS is_obj,
           CASE WHEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.liked_movies') = 'ARRAY'
                THEN list_transform(
                         list_filter(json_extract(doc, '$.liked_movies[*]'), lambda x: json_type(x) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(x AS BIGINT) IS NOT NULL),
                         lambda x: CAST(x AS BIGINT))
           END AS ints
    FROM valid
)
SELECT request_id,
       CASE WHEN is_obj AND coalesce(len(ints), 0) > 0 THEN ints END AS liked_movies,
       CASE WHEN NOT is_obj THEN 'invalid JSON'
            WHEN coalesce(len(ints), 0) = 0 THEN 'liked_movies is required' END AS error
FROM decoded
