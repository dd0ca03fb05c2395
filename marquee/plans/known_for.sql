-- The ten movies of each person in a cast that most users rated.
-- include: attach_metadata
WITH roles AS (
    SELECT DISTINCT unnest(cast_names) AS name, movieId, title, cast_names FROM attach_metadata
),
raters AS (
    SELECT movieId, count(DISTINCT userId) AS raters FROM ratings GROUP BY movieId
),
ranked AS (
    SELECT r.name, r.movieId, r.title, list_position(r.cast_names, r.name) AS billing, coalesce(n.raters, 0) AS raters,
           row_number() OVER (PARTITION BY r.name ORDER BY coalesce(n.raters, 0) DESC, r.movieId) AS rk
    FROM roles r LEFT JOIN raters n ON n.movieId = r.movieId
)
SELECT name, CAST(rk AS INTEGER) AS rank, movieId, title, CAST(billing AS INTEGER) AS billing, raters
FROM ranked WHERE rk <= 10
