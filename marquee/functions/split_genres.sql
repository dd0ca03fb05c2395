-- Genres split on every pipe, empty pieces kept.
SELECT movieId, string_split(genres, '|') AS genre_list FROM movies
