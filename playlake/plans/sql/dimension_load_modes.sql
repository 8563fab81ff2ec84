-- Stored rows after loading the users dimension twice per mode.
WITH u AS (SELECT count(*) AS n FROM (SELECT DISTINCT TRY_CAST(userId AS INTEGER), firstName, lastName, gender, level
           FROM play_log WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''))
SELECT 'overwrite' AS mode, n AS stored_rows, n AS distinct_rows FROM u
UNION ALL SELECT 'insert', 2 * n, n FROM u
