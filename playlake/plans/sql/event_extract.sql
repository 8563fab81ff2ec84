-- Log rows naming an artist, eleven columns, listener id as an integer.
WITH ex AS (
  SELECT artist, firstName, gender, CAST(itemInSession AS INTEGER) AS itemInSession, lastName, length, level,
         location, sessionId, song, TRY_CAST(NULLIF(userId, '') AS INTEGER) AS userId, source_file, ts
  FROM play_log WHERE artist IS NOT NULL AND artist <> '')
SELECT * EXCLUDE (source_file, ts) FROM ex
