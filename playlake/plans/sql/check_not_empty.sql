-- Non-empty checks of staged inputs and the fact.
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
keyed AS (
  SELECT md5(c.song_id || strftime(make_timestamp((p.ts // 1000) * 1000000), '%Y-%m-%d %H:%M:%S')
             || CASE WHEN p.userId IS NULL OR p.userId = '' THEN '-NOUSER-' ELSE p.userId END) AS songplay_id,
         make_timestamp((p.ts // 1000) * 1000000) AS start_time,
         CASE WHEN p.userId IS NULL OR p.userId = '' THEN -9999 ELSE TRY_CAST(p.userId AS INTEGER) END AS user_id,
         p.level, c.song_id, c.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
  FROM play_log p
  JOIN cat c ON p.song = c.title AND p.artist = c.artist_name AND trunc(p.length) = trunc(c.duration)
  WHERE p.page = 'NextSong' AND p.ts IS NOT NULL AND c.song_id IS NOT NULL),
users AS (SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
          FROM play_log WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''),
songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM cat WHERE song_id IS NOT NULL),
artists AS (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
                   artist_longitude AS longitude FROM cat WHERE artist_id IS NOT NULL),
time AS (SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
                CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
                CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
         FROM keyed WHERE start_time IS NOT NULL),
ne AS (
  SELECT 'staging_events' AS table_name, CAST((SELECT count(*) FROM play_log) > 0 AS INTEGER) AS observed
  UNION ALL SELECT 'staging_songs', CAST((SELECT count(*) FROM song_files) > 0 AS INTEGER)
  UNION ALL SELECT 'songplays', CAST((SELECT count(*) FROM keyed) > 0 AS INTEGER))
SELECT table_name, observed, 1 AS expected, observed = 1 AS passed FROM ne
