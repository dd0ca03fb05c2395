-- Genres shown with comma and space between the pieces.
SELECT movieId, array_to_string(string_split(genres, '|'), ', ') AS genres_label FROM movies
