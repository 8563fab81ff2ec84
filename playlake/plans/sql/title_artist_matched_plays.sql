-- Plays by a listener paired with distinct catalogue records of the same title and artist (no id).
WITH cat AS (
  SELECT path,
         TRY_CAST(json_extract(body, '$.num_songs') AS INTEGER) AS num_songs,
         json_extract_string(body, '$.artist_id') AS artist_id,
         json_extract_string(body, '$.artist_name') AS artist_name,
         TRY_CAST(json_extract(body, '$.artist_latitude') AS DOUBLE) AS artist_latitude,
         TRY_CAST(json_extract(body, '$.artist_longitude') AS DOUBLE) AS artist_longitude,
         json_extract_string(body, '$.artist_location') AS artist_location,
         json_extract_string(body, '$.song_id') AS song_id,
         json_extract_string(body, '$.title') AS title,
         TRY_CAST(json_extract(body, '$.duration') AS DOUBLE) AS duration,
         TRY_CAST(json_extract(body, '$.year') AS INTEGER) AS year
  FROM song_files),
rec AS (SELECT DISTINCT * EXCLUDE (path) FROM cat)
SELECT make_timestamp((p.ts // 1000) * 1000000) AS start_time, TRY_CAST(p.userId AS INTEGER) AS user_id, p.level,
       c.song_id, c.artist_id, p.sessionId AS session_id, c.artist_location AS location, p.userAgent AS user_agent,
       CAST(month(make_timestamp((p.ts // 1000) * 1000000)) AS INTEGER) AS month,
       CAST(year(make_timestamp((p.ts // 1000) * 1000000)) AS INTEGER) AS year
FROM play_log p JOIN rec c ON p.song = c.title AND p.artist = c.artist_name
WHERE p.page = 'NextSong' AND p.userId IS NOT NULL AND p.userId <> ''
