-- Last extract row in arrival order per (user, session, item).
WITH ex AS (
  SELECT artist, firstName, gender, CAST(itemInSession AS INTEGER) AS itemInSession, lastName, length, level,
         location, sessionId, song, TRY_CAST(NULLIF(userId, '') AS INTEGER) AS userId, source_file, ts
  FROM play_log WHERE artist IS NOT NULL AND artist <> ''),
r AS (SELECT *, row_number() OVER (PARTITION BY userId, sessionId, itemInSession
        ORDER BY source_file DESC NULLS LAST, ts DESC NULLS LAST, artist DESC NULLS LAST, song DESC NULLS LAST,
                 firstName DESC NULLS LAST, lastName DESC NULLS LAST) AS rn FROM ex WHERE userId IS NOT NULL)
SELECT userId AS user_id, sessionId AS session_id, itemInSession AS session_item_number, artist AS artist_name,
       song AS song_title, firstName AS user_first_name, lastName AS user_last_name
FROM r WHERE rn = 1
