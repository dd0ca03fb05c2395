-- Distinct title terms with the number of titles containing them.
-- include: title_postings
SELECT term, count(DISTINCT movieId) AS df FROM title_postings GROUP BY term
