-- All checks of the loaded star schema in one report.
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
  UNION ALL SELECT 'songplays', CAST((SELECT count(*) FROM keyed) > 0 AS INTEGER)),
uk AS (
  SELECT 'songplays' AS table_name, 'songplay_id' AS key_column, (SELECT max(n) FROM (SELECT count(songplay_id) AS n FROM keyed GROUP BY songplay_id)) AS observed
  UNION ALL SELECT 'users', 'user_id', (SELECT max(n) FROM (SELECT count(user_id) AS n FROM users GROUP BY user_id))
  UNION ALL SELECT 'songs', 'song_id', (SELECT max(n) FROM (SELECT count(song_id) AS n FROM songs GROUP BY song_id))
  UNION ALL SELECT 'artists', 'artist_id', (SELECT max(n) FROM (SELECT count(artist_id) AS n FROM artists GROUP BY artist_id))
  UNION ALL SELECT 'time', 'start_time', (SELECT max(n) FROM (SELECT count(start_time) AS n FROM time GROUP BY start_time))),
nn AS (
  SELECT 'songplays' AS table_name, 'songplay_id' AS column_name, count(*) FILTER (WHERE songplay_id IS NULL) AS null_count FROM keyed
  UNION ALL SELECT 'songplays' AS table_name, 'start_time' AS column_name, count(*) FILTER (WHERE start_time IS NULL) AS null_count FROM keyed
  UNION ALL SELECT 'songplays' AS table_name, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_count FROM keyed
  UNION ALL SELECT 'users' AS table_name, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_count FROM users
  UNION ALL SELECT 'songs' AS table_name, 'song_id' AS column_name, count(*) FILTER (WHERE song_id IS NULL) AS null_count FROM songs
  UNION ALL SELECT 'artists' AS table_name, 'artist_id' AS column_name, count(*) FILTER (WHERE artist_id IS NULL) AS null_count FROM artists
  UNION ALL SELECT 'time' AS table_name, 'start_time' AS column_name, count(*) FILTER (WHERE start_time IS NULL) AS null_count FROM time
  UNION ALL SELECT 'time' AS table_name, 'hour' AS column_name, count(*) FILTER (WHERE hour IS NULL) AS null_count FROM time
  UNION ALL SELECT 'time' AS table_name, 'day' AS column_name, count(*) FILTER (WHERE day IS NULL) AS null_count FROM time
  UNION ALL SELECT 'time' AS table_name, 'week' AS column_name, count(*) FILTER (WHERE week IS NULL) AS null_count FROM time
  UNION ALL SELECT 'time' AS table_name, 'month' AS column_name, count(*) FILTER (WHERE month IS NULL) AS null_count FROM time
  UNION ALL SELECT 'time' AS table_name, 'year' AS column_name, count(*) FILTER (WHERE year IS NULL) AS null_count FROM time
  UNION ALL SELECT 'time' AS table_name, 'weekday' AS column_name, count(*) FILTER (WHERE weekday IS NULL) AS null_count FROM time),
fk AS (
  SELECT 'user_id' AS fact_column, 'users' AS dimension, count(*) AS missing_rows, count(DISTINCT user_id) AS missing_keys FROM keyed WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
  UNION ALL SELECT 'song_id' AS fact_column, 'songs' AS dimension, count(*) AS missing_rows, count(DISTINCT song_id) AS missing_keys FROM keyed WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM songs WHERE song_id IS NOT NULL)
  UNION ALL SELECT 'artist_id' AS fact_column, 'artists' AS dimension, count(*) AS missing_rows, count(DISTINCT artist_id) AS missing_keys FROM keyed WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM artists WHERE artist_id IS NOT NULL)
  UNION ALL SELECT 'start_time' AS fact_column, 'time' AS dimension, count(*) AS missing_rows, count(DISTINCT start_time) AS missing_keys FROM keyed WHERE start_time IS NOT NULL AND start_time NOT IN (SELECT start_time FROM time WHERE start_time IS NOT NULL)),
r AS (
  SELECT 'not_empty' AS check_name, table_name, CAST(NULL AS VARCHAR) AS column_name, CAST(observed AS BIGINT) AS observed, CAST(1 AS BIGINT) AS expected FROM ne
  UNION ALL SELECT 'unique_key', table_name, key_column, observed, 1 FROM uk
  UNION ALL SELECT 'not_null', table_name, column_name, null_count, 0 FROM nn
  UNION ALL SELECT 'foreign_key', 'songplays', fact_column, missing_rows, 0 FROM fk)
SELECT *, COALESCE(observed = expected, false) AS passed FROM r
