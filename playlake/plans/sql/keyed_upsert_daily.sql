-- The session-item table after upserting every daily file in order.
WITH ex AS (
  SELECT artist, firstName, gender, CAST(itemInSession AS INTEGER) AS itemInSession, lastName, length, level,
         location, sessionId, song, TRY_CAST(NULLIF(userId, '') AS INTEGER) AS userId, source_file, ts
  FROM play_log WHERE artist IS NOT NULL AND artist <> ''),
r AS (SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession
        ORDER BY source_file DESC NULLS LAST, ts DESC NULLS LAST, artist DESC NULLS LAST, song DESC NULLS LAST,
                 length DESC NULLS LAST) AS rn FROM ex)
SELECT sessionId AS session_id, itemInSession AS session_item_number, artist AS artist_name, song AS song_title,
       length AS song_length
FROM r WHERE rn = 1
