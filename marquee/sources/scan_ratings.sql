-- Every stored ratings row, unchanged.
SELECT userId, movieId, rating, rated_at FROM ratings
