-- Distinct listeners, plays, first and last play per title of the extract.
WITH ex AS (
  SELECT artist, firstName, gender, CAST(itemInSession AS INTEGER) AS itemInSession, lastName, length, level,
         location, sessionId, song, TRY_CAST(NULLIF(userId, '') AS INTEGER) AS userId, source_file, ts
  FROM play_log WHERE artist IS NOT NULL AND artist <> '')
SELECT song, count(DISTINCT userId) AS listeners, count(*) AS plays,
       make_timestamp(min(ts) * 1000) AS first_play_time, make_timestamp(max(ts) * 1000) AS last_play_time
FROM ex GROUP BY song
