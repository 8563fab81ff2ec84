-- Fact rows with the listener's attributes that held at the play's time.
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
         p.level, c.song_id, c.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent, p.ts
  FROM play_log p
  JOIN cat c ON p.song = c.title AND p.artist = c.artist_name AND trunc(p.length) = trunc(c.duration)
  WHERE p.page = 'NextSong' AND p.ts IS NOT NULL AND c.song_id IS NOT NULL),
ranked AS (
  SELECT TRY_CAST(userId AS INTEGER) AS user_id, ts, level, firstName, lastName, gender,
         row_number() OVER (PARTITION BY TRY_CAST(userId AS INTEGER), ts
                            ORDER BY level DESC NULLS LAST, firstName DESC NULLS LAST, lastName DESC NULLS LAST,
                                     gender DESC NULLS LAST) AS place
  FROM play_log WHERE userId <> '' AND ts IS NOT NULL AND TRY_CAST(userId AS INTEGER) IS NOT NULL),
states AS (
  SELECT *, row(level, firstName, lastName, gender) IS DISTINCT FROM
            lag(row(level, firstName, lastName, gender)) OVER (PARTITION BY user_id ORDER BY ts)
            OR row_number() OVER (PARTITION BY user_id ORDER BY ts) = 1 AS starts
  FROM ranked WHERE place = 1),
versions AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY ts) AS INTEGER) AS version FROM states WHERE starts)
SELECT k.songplay_id, k.start_time, k.user_id, k.song_id, k.session_id, v.version,
       make_timestamp(v.ts * 1000) AS valid_from, v.level, v.firstName AS first_name, v.lastName AS last_name, v.gender
FROM keyed k ASOF LEFT JOIN versions v ON k.user_id = v.user_id AND k.ts >= v.ts
