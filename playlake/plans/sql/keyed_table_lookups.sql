-- Three questions, each answered from one key of a keyed table.
WITH by_item AS (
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
),
playlist AS (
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
),
listeners AS (
  WITH ex AS (
    SELECT artist, firstName, gender, CAST(itemInSession AS INTEGER) AS itemInSession, lastName, length, level,
           location, sessionId, song, TRY_CAST(NULLIF(userId, '') AS INTEGER) AS userId, source_file, ts
    FROM play_log WHERE artist IS NOT NULL AND artist <> ''),
  r AS (SELECT *, row_number() OVER (PARTITION BY song, userId
          ORDER BY source_file DESC NULLS LAST, ts DESC NULLS LAST, firstName DESC NULLS LAST,
                   lastName DESC NULLS LAST) AS rn FROM ex WHERE userId IS NOT NULL)
  SELECT song AS song_title, userId AS user_id, firstName AS user_first_name, lastName AS user_last_name
  FROM r WHERE rn = 1
),
s AS (SELECT min(session_id) AS id FROM playlist WHERE user_id = 7 AND session_item_number = 4),
heard AS (SELECT * FROM by_item WHERE session_id = (SELECT id FROM s) AND session_item_number = 4)
SELECT 1 AS question, session_item_number AS item, NULL AS user_id, artist_name, song_title, song_length,
       NULL AS user_first_name, NULL AS user_last_name FROM heard
UNION ALL
SELECT 2, session_item_number, user_id, artist_name, song_title, NULL, user_first_name, user_last_name
FROM playlist WHERE user_id = 7 AND session_id = (SELECT id FROM s)
UNION ALL
SELECT 3, NULL, user_id, NULL, song_title, NULL, user_first_name, user_last_name
FROM listeners WHERE song_title = (SELECT song_title FROM heard)
