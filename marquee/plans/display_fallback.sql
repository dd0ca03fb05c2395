-- Display labels with fallbacks for every linked catalog movie.
-- include: attach_metadata
SELECT movieId,
       CASE WHEN length(poster_path) > 0 THEN 'https://image.tmdb.org/t/p/w500' || poster_path
            ELSE 'No poster available' END AS poster_label,
       coalesce(nullif(CASE WHEN has_overview THEN overview ELSE 'Plot details not available.' END, ''),
                'No plot available') AS plot_label,
       coalesce(nullif(array_to_string(coalesce(cast_names[1:5], []), ', '), ''), 'No cast available') AS cast_label
FROM attach_metadata
