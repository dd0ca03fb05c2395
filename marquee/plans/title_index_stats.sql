-- Size of the title index and its most frequent terms.
-- include: title_postings, title_vocabulary
WITH hot AS (
    SELECT term, df FROM title_vocabulary ORDER BY df DESC, term LIMIT 10
)
SELECT count(DISTINCT movieId) AS texts, count(*) AS tokens,
       CASE WHEN count(*) > 0 THEN count(*) / count(DISTINCT movieId) END AS mean_length,
       (SELECT count(*) FROM title_vocabulary) AS terms,
       coalesce((SELECT list(term ORDER BY df DESC, term) FROM hot), []) AS hot_terms,
       coalesce((SELECT list(df ORDER BY df DESC, term) FROM hot), []) AS hot_df
FROM title_postings
