-- Positional index of all titles.
-- include: title_postings
SELECT term, movieId, pos, dl FROM title_postings
