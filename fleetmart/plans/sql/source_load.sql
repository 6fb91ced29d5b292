-- Row counts of the nine raw sources, repeats and soft-deleted records included.
SELECT 'launches' AS table_name, count(*) AS rows FROM launches
UNION ALL SELECT 'payloads', count(*) FROM payloads
UNION ALL SELECT 'satellites', count(*) FROM satellites
UNION ALL SELECT 'rockets', count(*) FROM rockets
UNION ALL SELECT 'cores', count(*) FROM cores
UNION ALL SELECT 'crew', count(*) FROM crew
UNION ALL SELECT 'capsules', count(*) FROM capsules
UNION ALL SELECT 'landpads', count(*) FROM landpads
UNION ALL SELECT 'dragons', count(*) FROM dragons
