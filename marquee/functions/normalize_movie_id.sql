-- Movie id from the first white-space token of a details request, when all ASCII digits.
SELECT request_id,
       TRY_CAST(nullif(regexp_extract(movie_ref, '^[ \t\n\r\f\v]*([0-9]+)(?:[ \t\n\r\f\v]|$)', 1), '') AS BIGINT) AS movieId
FROM detail_requests
