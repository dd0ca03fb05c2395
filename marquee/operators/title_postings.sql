-- One row per token occurrence of every non-null title: lower-cased runs of
-- letters and digits joined only by an inner straight or curly apostrophe.
WITH docs AS (
    SELECT movieId, regexp_extract_all(lower(title), '[\p{L}\p{N}]+(?:[''’][\p{L}\p{N}]+)*') AS toks
    FROM movies WHERE title IS NOT NULL
)
SELECT term, movieId, CAST(pos AS INTEGER) AS pos, CAST(dl AS INTEGER) AS dl FROM (
    SELECT movieId, unnest(toks) AS term, unnest(range(len(toks))) AS pos, len(toks) AS dl
    FROM docs WHERE len(toks) > 0)
