-- Row counts of the extract and the three keyed tables.
WITH ex AS (
  SELECT artist, firstName, gender, CAST(itemInSession AS INTEGER) AS itemInSession, lastName, length, level,
         location, sessionId, song, TRY_CAST(NULLIF(userId, '') AS INTEGER) AS userId, source_file, ts
  FROM play_log WHERE artist IS NOT NULL AND artist <> '')
SELECT 'event_extract' AS table_name, count(*) AS row_count FROM ex
UNION ALL SELECT 'song_by_session_item', count(*) FROM (SELECT DISTINCT sessionId, itemInSession FROM ex)
UNION ALL SELECT 'session_playlist', count(*) FROM (SELECT DISTINCT userId, sessionId, itemInSession FROM ex WHERE userId IS NOT NULL)
UNION ALL SELECT 'song_listeners', count(*) FROM (SELECT DISTINCT song, userId FROM ex WHERE userId IS NOT NULL)
